-- Rows, distinct rows, extra copies and repeated groups per feed (all columns compared).
SELECT 'clientes' AS feed, CAST(coalesce(sum(c), 0) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(coalesce(sum(c), 0) - count(*) AS BIGINT) AS n_extra, count(*) FILTER (WHERE c > 1) AS n_groups FROM (SELECT id_cliente, nome, data_nascimento, sexo, id_cidade, batch_id, loaded_at, count(*) AS c FROM clientes GROUP BY ALL)
UNION ALL
SELECT 'cidades' AS feed, CAST(coalesce(sum(c), 0) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(coalesce(sum(c), 0) - count(*) AS BIGINT) AS n_extra, count(*) FILTER (WHERE c > 1) AS n_groups FROM (SELECT id_cidade, nome_cidade, uf, batch_id, loaded_at, count(*) AS c FROM cidades GROUP BY ALL)
UNION ALL
SELECT 'produtos' AS feed, CAST(coalesce(sum(c), 0) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(coalesce(sum(c), 0) - count(*) AS BIGINT) AS n_extra, count(*) FILTER (WHERE c > 1) AS n_groups FROM (SELECT id_produto, nome, categoria, marca, preco_unitario, batch_id, loaded_at, count(*) AS c FROM produtos GROUP BY ALL)
UNION ALL
SELECT 'lojas' AS feed, CAST(coalesce(sum(c), 0) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(coalesce(sum(c), 0) - count(*) AS BIGINT) AS n_extra, count(*) FILTER (WHERE c > 1) AS n_groups FROM (SELECT id_loja, nome, id_cidade, gerente, batch_id, loaded_at, count(*) AS c FROM lojas GROUP BY ALL)
UNION ALL
SELECT 'vendedores' AS feed, CAST(coalesce(sum(c), 0) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(coalesce(sum(c), 0) - count(*) AS BIGINT) AS n_extra, count(*) FILTER (WHERE c > 1) AS n_groups FROM (SELECT id_vendedor, nome, id_loja, batch_id, loaded_at, count(*) AS c FROM vendedores GROUP BY ALL)
UNION ALL
SELECT 'gerentes' AS feed, CAST(coalesce(sum(c), 0) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(coalesce(sum(c), 0) - count(*) AS BIGINT) AS n_extra, count(*) FILTER (WHERE c > 1) AS n_groups FROM (SELECT id_gerente, nome_gerente, batch_id, loaded_at, count(*) AS c FROM gerentes GROUP BY ALL)
UNION ALL
SELECT 'pedidos' AS feed, CAST(coalesce(sum(c), 0) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(coalesce(sum(c), 0) - count(*) AS BIGINT) AS n_extra, count(*) FILTER (WHERE c > 1) AS n_groups FROM (SELECT id_pedido, id_cliente, id_vendedor, data_pedido, valor_total, batch_id, loaded_at, count(*) AS c FROM pedidos GROUP BY ALL)
UNION ALL
SELECT 'itens_pedidos' AS feed, CAST(coalesce(sum(c), 0) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(coalesce(sum(c), 0) - count(*) AS BIGINT) AS n_extra, count(*) FILTER (WHERE c > 1) AS n_groups FROM (SELECT id_pedido, id_produto, quantidade, preco_unitario, desconto, batch_id, loaded_at, count(*) AS c FROM itens_pedidos GROUP BY ALL)
UNION ALL
SELECT 'entregas' AS feed, CAST(coalesce(sum(c), 0) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(coalesce(sum(c), 0) - count(*) AS BIGINT) AS n_extra, count(*) FILTER (WHERE c > 1) AS n_groups FROM (SELECT id_entrega, id_pedido, data_entrega, transportadora, custo_frete, batch_id, loaded_at, count(*) AS c FROM entregas GROUP BY ALL)
