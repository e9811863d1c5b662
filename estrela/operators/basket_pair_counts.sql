-- Pairs of different products found together in at least 20 current orders.
WITH b AS (SELECT DISTINCT CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS o, CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END AS p FROM itens_pedidos
           WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IN (SELECT k FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_pedido DESC NULLS LAST, id_cliente DESC NULLS LAST, id_vendedor DESC NULLS LAST, data_pedido DESC NULLS LAST, valor_total DESC NULLS LAST) AS rn FROM pedidos WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1))
             AND CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END IN (SELECT k FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_produto DESC NULLS LAST, nome DESC NULLS LAST, categoria DESC NULLS LAST, marca DESC NULLS LAST, preco_unitario DESC NULLS LAST) AS rn FROM produtos WHERE CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1))),
n AS (SELECT count(DISTINCT o) AS baskets FROM b)
SELECT a.p AS product_a, c.p AS product_b, count(*) AS n_orders, count(*) / (SELECT CAST(baskets AS DOUBLE) FROM n) AS support
FROM b a JOIN b c ON a.o = c.o AND a.p < c.p GROUP BY 1, 2 HAVING count(*) >= 20
