-- Current row of each re-sent feed per integer key: the latest batch wins; ties in that
-- batch resolve to the greatest row, column by column.
SELECT 'clientes' AS feed, k AS id, batch_id, concat_ws(';', coalesce(id_cliente, ''), coalesce(nome, ''), coalesce(data_nascimento, ''), coalesce(sexo, ''), coalesce(id_cidade, '')) AS row_text FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_cliente DESC NULLS LAST, nome DESC NULLS LAST, data_nascimento DESC NULLS LAST, sexo DESC NULLS LAST, id_cidade DESC NULLS LAST) AS rn FROM clientes WHERE CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)
UNION ALL
SELECT 'cidades' AS feed, k AS id, batch_id, concat_ws(';', coalesce(id_cidade, ''), coalesce(nome_cidade, ''), coalesce(uf, '')) AS row_text FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_cidade DESC NULLS LAST, nome_cidade DESC NULLS LAST, uf DESC NULLS LAST) AS rn FROM cidades WHERE CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)
UNION ALL
SELECT 'produtos' AS feed, k AS id, batch_id, concat_ws(';', coalesce(id_produto, ''), coalesce(nome, ''), coalesce(categoria, ''), coalesce(marca, ''), coalesce(preco_unitario, '')) AS row_text FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_produto DESC NULLS LAST, nome DESC NULLS LAST, categoria DESC NULLS LAST, marca DESC NULLS LAST, preco_unitario DESC NULLS LAST) AS rn FROM produtos WHERE CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)
UNION ALL
SELECT 'lojas' AS feed, k AS id, batch_id, concat_ws(';', coalesce(id_loja, ''), coalesce(nome, ''), coalesce(id_cidade, ''), coalesce(gerente, '')) AS row_text FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_loja DESC NULLS LAST, nome DESC NULLS LAST, id_cidade DESC NULLS LAST, gerente DESC NULLS LAST) AS rn FROM lojas WHERE CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)
UNION ALL
SELECT 'vendedores' AS feed, k AS id, batch_id, concat_ws(';', coalesce(id_vendedor, ''), coalesce(nome, ''), coalesce(id_loja, '')) AS row_text FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_vendedor DESC NULLS LAST, nome DESC NULLS LAST, id_loja DESC NULLS LAST) AS rn FROM vendedores WHERE CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)
UNION ALL
SELECT 'pedidos' AS feed, k AS id, batch_id, concat_ws(';', coalesce(id_pedido, ''), coalesce(id_cliente, ''), coalesce(id_vendedor, ''), coalesce(data_pedido, ''), coalesce(valor_total, '')) AS row_text FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_pedido DESC NULLS LAST, id_cliente DESC NULLS LAST, id_vendedor DESC NULLS LAST, data_pedido DESC NULLS LAST, valor_total DESC NULLS LAST) AS rn FROM pedidos WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)
