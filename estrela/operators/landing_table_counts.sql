-- Row counts of the landing tables, unchanged while truncation is off.
SELECT 'clientes' AS tabela, count(*) AS rows_before, count(*) AS rows_after FROM clientes
UNION ALL
SELECT 'cidades' AS tabela, count(*) AS rows_before, count(*) AS rows_after FROM cidades
UNION ALL
SELECT 'produtos' AS tabela, count(*) AS rows_before, count(*) AS rows_after FROM produtos
UNION ALL
SELECT 'lojas' AS tabela, count(*) AS rows_before, count(*) AS rows_after FROM lojas
UNION ALL
SELECT 'vendedores' AS tabela, count(*) AS rows_before, count(*) AS rows_after FROM vendedores
UNION ALL
SELECT 'pedidos' AS tabela, count(*) AS rows_before, count(*) AS rows_after FROM pedidos
UNION ALL
SELECT 'itens_pedidos' AS tabela, count(*) AS rows_before, count(*) AS rows_after FROM itens_pedidos
UNION ALL
SELECT 'entregas' AS tabela, count(*) AS rows_before, count(*) AS rows_after FROM entregas
