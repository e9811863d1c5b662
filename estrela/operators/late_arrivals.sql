-- Rows per feed and days between business date and UTC load date.
WITH cur AS (SELECT k AS id_pedido, CASE WHEN regexp_full_match(trim(data_pedido, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_pedido, ' '), '%d/%m/%Y') AS DATE) END AS d FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_pedido DESC NULLS LAST, id_cliente DESC NULLS LAST, id_vendedor DESC NULLS LAST, data_pedido DESC NULLS LAST, valor_total DESC NULLS LAST) AS rn FROM pedidos WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)),
rows_ AS (
  SELECT 'pedidos' AS feed, CASE WHEN regexp_full_match(trim(data_pedido, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_pedido, ' '), '%d/%m/%Y') AS DATE) END AS d, loaded_at FROM pedidos
  UNION ALL
  SELECT 'itens_pedidos', cur.d, i.loaded_at FROM itens_pedidos i JOIN cur ON cur.id_pedido = CASE WHEN regexp_full_match(trim(i.id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(i.id_pedido, ' ') AS INTEGER) END
  UNION ALL
  SELECT 'entregas', CASE WHEN regexp_full_match(trim(data_entrega, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_entrega, ' '), '%d/%m/%Y') AS DATE) END, loaded_at FROM entregas
)
SELECT feed, CAST(CAST(timezone('UTC', loaded_at) AS DATE) - d AS INTEGER) AS lag_days, count(*) AS n_rows
FROM rows_ WHERE d IS NOT NULL GROUP BY 1, 2
