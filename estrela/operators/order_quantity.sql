-- Total quantity of each order over all its typed lines.
SELECT id_pedido, CAST(sum(quantidade) AS BIGINT) AS qtde_total FROM (
  SELECT CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS id_pedido, CASE WHEN regexp_full_match(replace(trim(quantidade, ' '), ',', '.'), '[+-]?[0-9]+') THEN TRY_CAST(replace(trim(quantidade, ' '), ',', '.') AS INTEGER) END AS quantidade
  FROM itens_pedidos WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END IS NOT NULL
) GROUP BY id_pedido
