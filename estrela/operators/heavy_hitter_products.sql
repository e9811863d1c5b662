-- The twenty products in the most typed order lines (ties by smaller id).
SELECT id_produto, count(*) AS est_lines FROM (SELECT CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END AS id_produto FROM itens_pedidos
  WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END IS NOT NULL)
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
