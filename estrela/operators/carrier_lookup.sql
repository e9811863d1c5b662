-- Every typed delivery row with its carrier key; missing and blank names take key 1.
WITH city AS (SELECT CAST(row_number() OVER (ORDER BY id_cidade) AS INTEGER) AS sk_cidade, * FROM (SELECT k AS id_cidade, upper(trim(nome_cidade, ' ')) AS nome_cidade, upper(trim(uf, ' ')) AS uf, CASE WHEN upper(trim(uf, ' ')) IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'Norte' WHEN upper(trim(uf, ' ')) IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste' WHEN upper(trim(uf, ' ')) IN ('DF', 'GO', 'MS', 'MT') THEN 'Centro-Oeste' WHEN upper(trim(uf, ' ')) IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste' WHEN upper(trim(uf, ' ')) IN ('PR', 'RS', 'SC') THEN 'Sul' ELSE 'Não informado' END AS regiao FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_cidade DESC NULLS LAST, nome_cidade DESC NULLS LAST, uf DESC NULLS LAST) AS rn FROM cidades WHERE CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1))),
store0 AS (SELECT k AS id_loja, trim(nome, ' ') AS nome_loja, CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END AS id_cidade, trim(gerente, ' ') AS gerente FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_loja DESC NULLS LAST, nome DESC NULLS LAST, id_cidade DESC NULLS LAST, gerente DESC NULLS LAST) AS rn FROM lojas WHERE CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)),
store AS (SELECT CAST(row_number() OVER (ORDER BY s.id_loja) AS INTEGER) AS sk_loja, s.id_loja, s.nome_loja, c.sk_cidade, s.gerente
          FROM store0 s JOIN city c USING (id_cidade)),
seller0 AS (SELECT k AS id_vendedor, coalesce(upper(substr(trim(nome, ' '), 1, 1)) || lower(substr(trim(nome, ' '), 2)), '') AS nome_vendedor,
                   CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END AS id_loja FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_vendedor DESC NULLS LAST, nome DESC NULLS LAST, id_loja DESC NULLS LAST) AS rn FROM vendedores WHERE CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)),
seller AS (SELECT CAST(row_number() OVER (ORDER BY v.id_vendedor) AS INTEGER) AS sk_vendedor, v.id_vendedor, v.nome_vendedor, s.sk_loja
           FROM seller0 v JOIN store s USING (id_loja)),
cust AS (SELECT *, CAST(year(DATE '2024-12-31') - year(nasc) - CASE WHEN nasc + to_years(CAST(year(DATE '2024-12-31') - year(nasc) AS INTEGER)) > DATE '2024-12-31' THEN 1 ELSE 0 END AS INTEGER) AS idade FROM (SELECT k AS id_cliente, upper(trim(nome, ' ')) AS nome_cliente, CASE WHEN regexp_full_match(trim(data_nascimento, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_nascimento, ' '), '%d/%m/%Y') AS DATE) END AS nasc, CASE WHEN upper(trim(sexo, ' ')) IN ('M','F') THEN upper(trim(sexo, ' ')) END AS sexo, CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END AS id_cidade FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_cliente DESC NULLS LAST, nome DESC NULLS LAST, data_nascimento DESC NULLS LAST, sexo DESC NULLS LAST, id_cidade DESC NULLS LAST) AS rn FROM clientes WHERE CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1))),
customer AS (SELECT CAST(row_number() OVER (ORDER BY c.id_cliente) AS INTEGER) AS sk_cliente, c.id_cliente, c.nome_cliente, c.sexo,
                    c.nasc AS data_nascimento, c.idade, CASE WHEN c.idade BETWEEN 0 AND 17 THEN 1 WHEN c.idade BETWEEN 18 AND 24 THEN 2 WHEN c.idade BETWEEN 25 AND 34 THEN 3 WHEN c.idade BETWEEN 35 AND 44 THEN 4 WHEN c.idade BETWEEN 45 AND 54 THEN 5 WHEN c.idade BETWEEN 55 AND 64 THEN 6 WHEN c.idade >= 65 THEN 7 END AS sk_faixa_etaria, ci.sk_cidade
             FROM cust c LEFT JOIN city ci ON ci.id_cidade = c.id_cidade),
product AS (SELECT CAST(row_number() OVER (ORDER BY id_produto) AS INTEGER) AS sk_produto, * FROM (SELECT k AS id_produto, trim(nome, ' ') AS nome_produto, trim(categoria, ' ') AS categoria, upper(trim(marca, ' ')) AS marca, CASE WHEN regexp_full_match(replace(trim(preco_unitario, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(preco_unitario, ' '), ',', '.') AS DECIMAL(18,2)) END AS preco_lista FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_produto DESC NULLS LAST, nome DESC NULLS LAST, categoria DESC NULLS LAST, marca DESC NULLS LAST, preco_unitario DESC NULLS LAST) AS rn FROM produtos WHERE CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1))),
days AS (SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS sk_data, d FROM (SELECT DISTINCT d FROM (
           SELECT CASE WHEN regexp_full_match(trim(data_pedido, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_pedido, ' '), '%d/%m/%Y') AS DATE) END AS d FROM pedidos UNION ALL SELECT CASE WHEN regexp_full_match(trim(data_entrega, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_entrega, ' '), '%d/%m/%Y') AS DATE) END FROM entregas) WHERE d IS NOT NULL)),
carrier AS (SELECT 1 AS sk_transporte, 'NÃO INFORMADO' AS nome_transportadora
            UNION ALL SELECT CAST(row_number() OVER (ORDER BY n) + 1 AS INTEGER), n FROM (
              SELECT DISTINCT upper(trim(transportadora, ' ')) AS n FROM entregas
              WHERE transportadora IS NOT NULL AND upper(trim(transportadora, ' ')) NOT IN ('', 'NÃO INFORMADO'))),
dels AS (SELECT CASE WHEN regexp_full_match(trim(id_entrega, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_entrega, ' ') AS INTEGER) END AS id_entrega, CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS id_pedido, upper(trim(transportadora, ' ')) AS transportadora
         FROM entregas WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL)
SELECT d.id_entrega, d.id_pedido, d.transportadora, coalesce(c.sk_transporte, 1) AS sk_transporte
FROM dels d LEFT JOIN carrier c ON c.nome_transportadora = coalesce(d.transportadora, 'NÃO INFORMADO')
