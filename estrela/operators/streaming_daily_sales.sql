-- Net sales and lines per order date of current orders.
WITH o AS (SELECT k AS id_pedido, CASE WHEN regexp_full_match(trim(data_pedido, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_pedido, ' '), '%d/%m/%Y') AS DATE) END AS data_pedido FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_pedido DESC NULLS LAST, id_cliente DESC NULLS LAST, id_vendedor DESC NULLS LAST, data_pedido DESC NULLS LAST, valor_total DESC NULLS LAST) AS rn FROM pedidos WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)),
l AS (SELECT CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS id_pedido, CAST(CASE WHEN regexp_full_match(replace(trim(quantidade, ' '), ',', '.'), '[+-]?[0-9]+') THEN TRY_CAST(replace(trim(quantidade, ' '), ',', '.') AS INTEGER) END * CASE WHEN regexp_full_match(replace(trim(preco_unitario, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(preco_unitario, ' '), ',', '.') AS DECIMAL(18,2)) END * (1 - coalesce(CASE WHEN regexp_full_match(replace(trim(desconto, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(desconto, ' '), ',', '.') AS DECIMAL(10,4)) END, 0)) AS DECIMAL(18,2)) AS net
      FROM itens_pedidos WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END IS NOT NULL)
SELECT o.data_pedido, CAST(sum(l.net) AS DECIMAL(28,2)) AS valor_liquido, count(*) AS n_linhas
FROM l JOIN o USING (id_pedido) WHERE o.data_pedido IS NOT NULL GROUP BY 1
