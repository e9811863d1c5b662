-- Current typed version of every order with the number of distinct versions seen.
WITH v AS (SELECT CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS k, count(DISTINCT (id_pedido, id_cliente, id_vendedor, data_pedido, valor_total)) AS versions FROM pedidos
           WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL GROUP BY 1)
SELECT c.k AS id_pedido, CASE WHEN regexp_full_match(trim(c.id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(c.id_cliente, ' ') AS INTEGER) END AS id_cliente, CASE WHEN regexp_full_match(trim(c.id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(c.id_vendedor, ' ') AS INTEGER) END AS id_vendedor, CASE WHEN regexp_full_match(trim(c.data_pedido, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(c.data_pedido, ' '), '%d/%m/%Y') AS DATE) END AS data_pedido,
       CASE WHEN regexp_full_match(replace(trim(c.valor_total, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(c.valor_total, ' '), ',', '.') AS DECIMAL(18,2)) END AS valor_total, c.batch_id, v.versions
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_pedido DESC NULLS LAST, id_cliente DESC NULLS LAST, id_vendedor DESC NULLS LAST, data_pedido DESC NULLS LAST, valor_total DESC NULLS LAST) AS rn FROM pedidos WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1) c JOIN v USING (k)
