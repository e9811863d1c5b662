-- Missing, blank, unparsable and padded values and the longest value of every feed column.
SELECT 'clientes' AS feed, 'id_cliente' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE id_cliente IS NULL) AS n_null, count(*) FILTER (WHERE id_cliente IS NOT NULL AND trim(id_cliente, ' ') = '') AS n_blank, count(*) FILTER (WHERE (id_cliente IS NOT NULL AND trim(id_cliente, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE id_cliente <> trim(id_cliente, ' ')) AS n_padded, CAST(max(length(id_cliente)) AS INTEGER) AS max_len FROM clientes
UNION ALL
SELECT 'clientes' AS feed, 'nome' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE nome IS NULL) AS n_null, count(*) FILTER (WHERE nome IS NOT NULL AND trim(nome, ' ') = '') AS n_blank, 0 AS n_unparsable, count(*) FILTER (WHERE nome <> trim(nome, ' ')) AS n_padded, CAST(max(length(nome)) AS INTEGER) AS max_len FROM clientes
UNION ALL
SELECT 'clientes' AS feed, 'data_nascimento' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE data_nascimento IS NULL) AS n_null, count(*) FILTER (WHERE data_nascimento IS NOT NULL AND trim(data_nascimento, ' ') = '') AS n_blank, count(*) FILTER (WHERE (data_nascimento IS NOT NULL AND trim(data_nascimento, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(data_nascimento, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_nascimento, ' '), '%d/%m/%Y') AS DATE) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE data_nascimento <> trim(data_nascimento, ' ')) AS n_padded, CAST(max(length(data_nascimento)) AS INTEGER) AS max_len FROM clientes
UNION ALL
SELECT 'clientes' AS feed, 'sexo' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE sexo IS NULL) AS n_null, count(*) FILTER (WHERE sexo IS NOT NULL AND trim(sexo, ' ') = '') AS n_blank, 0 AS n_unparsable, count(*) FILTER (WHERE sexo <> trim(sexo, ' ')) AS n_padded, CAST(max(length(sexo)) AS INTEGER) AS max_len FROM clientes
UNION ALL
SELECT 'clientes' AS feed, 'id_cidade' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE id_cidade IS NULL) AS n_null, count(*) FILTER (WHERE id_cidade IS NOT NULL AND trim(id_cidade, ' ') = '') AS n_blank, count(*) FILTER (WHERE (id_cidade IS NOT NULL AND trim(id_cidade, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE id_cidade <> trim(id_cidade, ' ')) AS n_padded, CAST(max(length(id_cidade)) AS INTEGER) AS max_len FROM clientes
UNION ALL
SELECT 'cidades' AS feed, 'id_cidade' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE id_cidade IS NULL) AS n_null, count(*) FILTER (WHERE id_cidade IS NOT NULL AND trim(id_cidade, ' ') = '') AS n_blank, count(*) FILTER (WHERE (id_cidade IS NOT NULL AND trim(id_cidade, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE id_cidade <> trim(id_cidade, ' ')) AS n_padded, CAST(max(length(id_cidade)) AS INTEGER) AS max_len FROM cidades
UNION ALL
SELECT 'cidades' AS feed, 'nome_cidade' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE nome_cidade IS NULL) AS n_null, count(*) FILTER (WHERE nome_cidade IS NOT NULL AND trim(nome_cidade, ' ') = '') AS n_blank, 0 AS n_unparsable, count(*) FILTER (WHERE nome_cidade <> trim(nome_cidade, ' ')) AS n_padded, CAST(max(length(nome_cidade)) AS INTEGER) AS max_len FROM cidades
UNION ALL
SELECT 'cidades' AS feed, 'uf' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE uf IS NULL) AS n_null, count(*) FILTER (WHERE uf IS NOT NULL AND trim(uf, ' ') = '') AS n_blank, 0 AS n_unparsable, count(*) FILTER (WHERE uf <> trim(uf, ' ')) AS n_padded, CAST(max(length(uf)) AS INTEGER) AS max_len FROM cidades
UNION ALL
SELECT 'produtos' AS feed, 'id_produto' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE id_produto IS NULL) AS n_null, count(*) FILTER (WHERE id_produto IS NOT NULL AND trim(id_produto, ' ') = '') AS n_blank, count(*) FILTER (WHERE (id_produto IS NOT NULL AND trim(id_produto, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE id_produto <> trim(id_produto, ' ')) AS n_padded, CAST(max(length(id_produto)) AS INTEGER) AS max_len FROM produtos
UNION ALL
SELECT 'produtos' AS feed, 'nome' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE nome IS NULL) AS n_null, count(*) FILTER (WHERE nome IS NOT NULL AND trim(nome, ' ') = '') AS n_blank, 0 AS n_unparsable, count(*) FILTER (WHERE nome <> trim(nome, ' ')) AS n_padded, CAST(max(length(nome)) AS INTEGER) AS max_len FROM produtos
UNION ALL
SELECT 'produtos' AS feed, 'categoria' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE categoria IS NULL) AS n_null, count(*) FILTER (WHERE categoria IS NOT NULL AND trim(categoria, ' ') = '') AS n_blank, 0 AS n_unparsable, count(*) FILTER (WHERE categoria <> trim(categoria, ' ')) AS n_padded, CAST(max(length(categoria)) AS INTEGER) AS max_len FROM produtos
UNION ALL
SELECT 'produtos' AS feed, 'marca' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE marca IS NULL) AS n_null, count(*) FILTER (WHERE marca IS NOT NULL AND trim(marca, ' ') = '') AS n_blank, 0 AS n_unparsable, count(*) FILTER (WHERE marca <> trim(marca, ' ')) AS n_padded, CAST(max(length(marca)) AS INTEGER) AS max_len FROM produtos
UNION ALL
SELECT 'produtos' AS feed, 'preco_unitario' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE preco_unitario IS NULL) AS n_null, count(*) FILTER (WHERE preco_unitario IS NOT NULL AND trim(preco_unitario, ' ') = '') AS n_blank, count(*) FILTER (WHERE (preco_unitario IS NOT NULL AND trim(preco_unitario, ' ') <> '') AND (CASE WHEN regexp_full_match(replace(trim(preco_unitario, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(preco_unitario, ' '), ',', '.') AS DECIMAL(18,2)) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE preco_unitario <> trim(preco_unitario, ' ')) AS n_padded, CAST(max(length(preco_unitario)) AS INTEGER) AS max_len FROM produtos
UNION ALL
SELECT 'lojas' AS feed, 'id_loja' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE id_loja IS NULL) AS n_null, count(*) FILTER (WHERE id_loja IS NOT NULL AND trim(id_loja, ' ') = '') AS n_blank, count(*) FILTER (WHERE (id_loja IS NOT NULL AND trim(id_loja, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE id_loja <> trim(id_loja, ' ')) AS n_padded, CAST(max(length(id_loja)) AS INTEGER) AS max_len FROM lojas
UNION ALL
SELECT 'lojas' AS feed, 'nome' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE nome IS NULL) AS n_null, count(*) FILTER (WHERE nome IS NOT NULL AND trim(nome, ' ') = '') AS n_blank, 0 AS n_unparsable, count(*) FILTER (WHERE nome <> trim(nome, ' ')) AS n_padded, CAST(max(length(nome)) AS INTEGER) AS max_len FROM lojas
UNION ALL
SELECT 'lojas' AS feed, 'id_cidade' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE id_cidade IS NULL) AS n_null, count(*) FILTER (WHERE id_cidade IS NOT NULL AND trim(id_cidade, ' ') = '') AS n_blank, count(*) FILTER (WHERE (id_cidade IS NOT NULL AND trim(id_cidade, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE id_cidade <> trim(id_cidade, ' ')) AS n_padded, CAST(max(length(id_cidade)) AS INTEGER) AS max_len FROM lojas
UNION ALL
SELECT 'lojas' AS feed, 'gerente' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE gerente IS NULL) AS n_null, count(*) FILTER (WHERE gerente IS NOT NULL AND trim(gerente, ' ') = '') AS n_blank, 0 AS n_unparsable, count(*) FILTER (WHERE gerente <> trim(gerente, ' ')) AS n_padded, CAST(max(length(gerente)) AS INTEGER) AS max_len FROM lojas
UNION ALL
SELECT 'vendedores' AS feed, 'id_vendedor' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE id_vendedor IS NULL) AS n_null, count(*) FILTER (WHERE id_vendedor IS NOT NULL AND trim(id_vendedor, ' ') = '') AS n_blank, count(*) FILTER (WHERE (id_vendedor IS NOT NULL AND trim(id_vendedor, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE id_vendedor <> trim(id_vendedor, ' ')) AS n_padded, CAST(max(length(id_vendedor)) AS INTEGER) AS max_len FROM vendedores
UNION ALL
SELECT 'vendedores' AS feed, 'nome' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE nome IS NULL) AS n_null, count(*) FILTER (WHERE nome IS NOT NULL AND trim(nome, ' ') = '') AS n_blank, 0 AS n_unparsable, count(*) FILTER (WHERE nome <> trim(nome, ' ')) AS n_padded, CAST(max(length(nome)) AS INTEGER) AS max_len FROM vendedores
UNION ALL
SELECT 'vendedores' AS feed, 'id_loja' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE id_loja IS NULL) AS n_null, count(*) FILTER (WHERE id_loja IS NOT NULL AND trim(id_loja, ' ') = '') AS n_blank, count(*) FILTER (WHERE (id_loja IS NOT NULL AND trim(id_loja, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE id_loja <> trim(id_loja, ' ')) AS n_padded, CAST(max(length(id_loja)) AS INTEGER) AS max_len FROM vendedores
UNION ALL
SELECT 'gerentes' AS feed, 'id_gerente' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE id_gerente IS NULL) AS n_null, count(*) FILTER (WHERE id_gerente IS NOT NULL AND trim(id_gerente, ' ') = '') AS n_blank, 0 AS n_unparsable, count(*) FILTER (WHERE id_gerente <> trim(id_gerente, ' ')) AS n_padded, CAST(max(length(id_gerente)) AS INTEGER) AS max_len FROM gerentes
UNION ALL
SELECT 'gerentes' AS feed, 'nome_gerente' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE nome_gerente IS NULL) AS n_null, count(*) FILTER (WHERE nome_gerente IS NOT NULL AND trim(nome_gerente, ' ') = '') AS n_blank, 0 AS n_unparsable, count(*) FILTER (WHERE nome_gerente <> trim(nome_gerente, ' ')) AS n_padded, CAST(max(length(nome_gerente)) AS INTEGER) AS max_len FROM gerentes
UNION ALL
SELECT 'pedidos' AS feed, 'id_pedido' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE id_pedido IS NULL) AS n_null, count(*) FILTER (WHERE id_pedido IS NOT NULL AND trim(id_pedido, ' ') = '') AS n_blank, count(*) FILTER (WHERE (id_pedido IS NOT NULL AND trim(id_pedido, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE id_pedido <> trim(id_pedido, ' ')) AS n_padded, CAST(max(length(id_pedido)) AS INTEGER) AS max_len FROM pedidos
UNION ALL
SELECT 'pedidos' AS feed, 'id_cliente' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE id_cliente IS NULL) AS n_null, count(*) FILTER (WHERE id_cliente IS NOT NULL AND trim(id_cliente, ' ') = '') AS n_blank, count(*) FILTER (WHERE (id_cliente IS NOT NULL AND trim(id_cliente, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE id_cliente <> trim(id_cliente, ' ')) AS n_padded, CAST(max(length(id_cliente)) AS INTEGER) AS max_len FROM pedidos
UNION ALL
SELECT 'pedidos' AS feed, 'id_vendedor' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE id_vendedor IS NULL) AS n_null, count(*) FILTER (WHERE id_vendedor IS NOT NULL AND trim(id_vendedor, ' ') = '') AS n_blank, count(*) FILTER (WHERE (id_vendedor IS NOT NULL AND trim(id_vendedor, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE id_vendedor <> trim(id_vendedor, ' ')) AS n_padded, CAST(max(length(id_vendedor)) AS INTEGER) AS max_len FROM pedidos
UNION ALL
SELECT 'pedidos' AS feed, 'data_pedido' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE data_pedido IS NULL) AS n_null, count(*) FILTER (WHERE data_pedido IS NOT NULL AND trim(data_pedido, ' ') = '') AS n_blank, count(*) FILTER (WHERE (data_pedido IS NOT NULL AND trim(data_pedido, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(data_pedido, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_pedido, ' '), '%d/%m/%Y') AS DATE) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE data_pedido <> trim(data_pedido, ' ')) AS n_padded, CAST(max(length(data_pedido)) AS INTEGER) AS max_len FROM pedidos
UNION ALL
SELECT 'pedidos' AS feed, 'valor_total' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE valor_total IS NULL) AS n_null, count(*) FILTER (WHERE valor_total IS NOT NULL AND trim(valor_total, ' ') = '') AS n_blank, count(*) FILTER (WHERE (valor_total IS NOT NULL AND trim(valor_total, ' ') <> '') AND (CASE WHEN regexp_full_match(replace(trim(valor_total, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(valor_total, ' '), ',', '.') AS DECIMAL(18,2)) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE valor_total <> trim(valor_total, ' ')) AS n_padded, CAST(max(length(valor_total)) AS INTEGER) AS max_len FROM pedidos
UNION ALL
SELECT 'itens_pedidos' AS feed, 'id_pedido' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE id_pedido IS NULL) AS n_null, count(*) FILTER (WHERE id_pedido IS NOT NULL AND trim(id_pedido, ' ') = '') AS n_blank, count(*) FILTER (WHERE (id_pedido IS NOT NULL AND trim(id_pedido, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE id_pedido <> trim(id_pedido, ' ')) AS n_padded, CAST(max(length(id_pedido)) AS INTEGER) AS max_len FROM itens_pedidos
UNION ALL
SELECT 'itens_pedidos' AS feed, 'id_produto' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE id_produto IS NULL) AS n_null, count(*) FILTER (WHERE id_produto IS NOT NULL AND trim(id_produto, ' ') = '') AS n_blank, count(*) FILTER (WHERE (id_produto IS NOT NULL AND trim(id_produto, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE id_produto <> trim(id_produto, ' ')) AS n_padded, CAST(max(length(id_produto)) AS INTEGER) AS max_len FROM itens_pedidos
UNION ALL
SELECT 'itens_pedidos' AS feed, 'quantidade' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE quantidade IS NULL) AS n_null, count(*) FILTER (WHERE quantidade IS NOT NULL AND trim(quantidade, ' ') = '') AS n_blank, count(*) FILTER (WHERE (quantidade IS NOT NULL AND trim(quantidade, ' ') <> '') AND (CASE WHEN regexp_full_match(replace(trim(quantidade, ' '), ',', '.'), '[+-]?[0-9]+') THEN TRY_CAST(replace(trim(quantidade, ' '), ',', '.') AS INTEGER) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE quantidade <> trim(quantidade, ' ')) AS n_padded, CAST(max(length(quantidade)) AS INTEGER) AS max_len FROM itens_pedidos
UNION ALL
SELECT 'itens_pedidos' AS feed, 'preco_unitario' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE preco_unitario IS NULL) AS n_null, count(*) FILTER (WHERE preco_unitario IS NOT NULL AND trim(preco_unitario, ' ') = '') AS n_blank, count(*) FILTER (WHERE (preco_unitario IS NOT NULL AND trim(preco_unitario, ' ') <> '') AND (CASE WHEN regexp_full_match(replace(trim(preco_unitario, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(preco_unitario, ' '), ',', '.') AS DECIMAL(18,2)) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE preco_unitario <> trim(preco_unitario, ' ')) AS n_padded, CAST(max(length(preco_unitario)) AS INTEGER) AS max_len FROM itens_pedidos
UNION ALL
SELECT 'itens_pedidos' AS feed, 'desconto' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE desconto IS NULL) AS n_null, count(*) FILTER (WHERE desconto IS NOT NULL AND trim(desconto, ' ') = '') AS n_blank, count(*) FILTER (WHERE (desconto IS NOT NULL AND trim(desconto, ' ') <> '') AND (CASE WHEN regexp_full_match(replace(trim(desconto, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(desconto, ' '), ',', '.') AS DECIMAL(10,4)) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE desconto <> trim(desconto, ' ')) AS n_padded, CAST(max(length(desconto)) AS INTEGER) AS max_len FROM itens_pedidos
UNION ALL
SELECT 'entregas' AS feed, 'id_entrega' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE id_entrega IS NULL) AS n_null, count(*) FILTER (WHERE id_entrega IS NOT NULL AND trim(id_entrega, ' ') = '') AS n_blank, count(*) FILTER (WHERE (id_entrega IS NOT NULL AND trim(id_entrega, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(id_entrega, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_entrega, ' ') AS INTEGER) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE id_entrega <> trim(id_entrega, ' ')) AS n_padded, CAST(max(length(id_entrega)) AS INTEGER) AS max_len FROM entregas
UNION ALL
SELECT 'entregas' AS feed, 'id_pedido' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE id_pedido IS NULL) AS n_null, count(*) FILTER (WHERE id_pedido IS NOT NULL AND trim(id_pedido, ' ') = '') AS n_blank, count(*) FILTER (WHERE (id_pedido IS NOT NULL AND trim(id_pedido, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE id_pedido <> trim(id_pedido, ' ')) AS n_padded, CAST(max(length(id_pedido)) AS INTEGER) AS max_len FROM entregas
UNION ALL
SELECT 'entregas' AS feed, 'data_entrega' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE data_entrega IS NULL) AS n_null, count(*) FILTER (WHERE data_entrega IS NOT NULL AND trim(data_entrega, ' ') = '') AS n_blank, count(*) FILTER (WHERE (data_entrega IS NOT NULL AND trim(data_entrega, ' ') <> '') AND (CASE WHEN regexp_full_match(trim(data_entrega, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_entrega, ' '), '%d/%m/%Y') AS DATE) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE data_entrega <> trim(data_entrega, ' ')) AS n_padded, CAST(max(length(data_entrega)) AS INTEGER) AS max_len FROM entregas
UNION ALL
SELECT 'entregas' AS feed, 'transportadora' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE transportadora IS NULL) AS n_null, count(*) FILTER (WHERE transportadora IS NOT NULL AND trim(transportadora, ' ') = '') AS n_blank, 0 AS n_unparsable, count(*) FILTER (WHERE transportadora <> trim(transportadora, ' ')) AS n_padded, CAST(max(length(transportadora)) AS INTEGER) AS max_len FROM entregas
UNION ALL
SELECT 'entregas' AS feed, 'custo_frete' AS coluna, count(*) AS n_rows, count(*) FILTER (WHERE custo_frete IS NULL) AS n_null, count(*) FILTER (WHERE custo_frete IS NOT NULL AND trim(custo_frete, ' ') = '') AS n_blank, count(*) FILTER (WHERE (custo_frete IS NOT NULL AND trim(custo_frete, ' ') <> '') AND (CASE WHEN regexp_full_match(replace(trim(custo_frete, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(custo_frete, ' '), ',', '.') AS DECIMAL(18,2)) END) IS NULL) AS n_unparsable, count(*) FILTER (WHERE custo_frete <> trim(custo_frete, ' ')) AS n_padded, CAST(max(length(custo_frete)) AS INTEGER) AS max_len FROM entregas
