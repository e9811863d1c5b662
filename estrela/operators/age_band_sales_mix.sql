-- Net sales, customers and fact rows per age band and sex.
WITH cust AS (SELECT *, CAST(year(DATE '2024-12-31') - year(nasc) - CASE WHEN nasc + to_years(CAST(year(DATE '2024-12-31') - year(nasc) AS INTEGER)) > DATE '2024-12-31' THEN 1 ELSE 0 END AS INTEGER) AS idade FROM (SELECT k AS id_cliente, upper(trim(nome, ' ')) AS nome_cliente, CASE WHEN regexp_full_match(trim(data_nascimento, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_nascimento, ' '), '%d/%m/%Y') AS DATE) END AS nasc, CASE WHEN upper(trim(sexo, ' ')) IN ('M','F') THEN upper(trim(sexo, ' ')) END AS sexo, CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END AS id_cidade FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_cliente DESC NULLS LAST, nome DESC NULLS LAST, data_nascimento DESC NULLS LAST, sexo DESC NULLS LAST, id_cidade DESC NULLS LAST) AS rn FROM clientes WHERE CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1))),
cust2 AS (SELECT *, CASE WHEN idade BETWEEN 0 AND 17 THEN 1 WHEN idade BETWEEN 18 AND 24 THEN 2 WHEN idade BETWEEN 25 AND 34 THEN 3 WHEN idade BETWEEN 35 AND 44 THEN 4 WHEN idade BETWEEN 45 AND 54 THEN 5 WHEN idade BETWEEN 55 AND 64 THEN 6 WHEN idade >= 65 THEN 7 END AS sk_faixa_etaria FROM cust),
prod AS (SELECT k AS id_produto, trim(nome, ' ') AS nome_produto, trim(categoria, ' ') AS categoria, upper(trim(marca, ' ')) AS marca, CASE WHEN regexp_full_match(replace(trim(preco_unitario, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(preco_unitario, ' '), ',', '.') AS DECIMAL(18,2)) END AS preco_lista FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_produto DESC NULLS LAST, nome DESC NULLS LAST, categoria DESC NULLS LAST, marca DESC NULLS LAST, preco_unitario DESC NULLS LAST) AS rn FROM produtos WHERE CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)),
city AS (SELECT k AS id_cidade, upper(trim(nome_cidade, ' ')) AS nome_cidade, upper(trim(uf, ' ')) AS uf, CASE WHEN upper(trim(uf, ' ')) IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'Norte' WHEN upper(trim(uf, ' ')) IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste' WHEN upper(trim(uf, ' ')) IN ('DF', 'GO', 'MS', 'MT') THEN 'Centro-Oeste' WHEN upper(trim(uf, ' ')) IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste' WHEN upper(trim(uf, ' ')) IN ('PR', 'RS', 'SC') THEN 'Sul' ELSE 'Não informado' END AS regiao FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_cidade DESC NULLS LAST, nome_cidade DESC NULLS LAST, uf DESC NULLS LAST) AS rn FROM cidades WHERE CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)),
store AS (SELECT k AS id_loja, trim(nome, ' ') AS nome_loja, CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END AS id_cidade, trim(gerente, ' ') AS gerente FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_loja DESC NULLS LAST, nome DESC NULLS LAST, id_cidade DESC NULLS LAST, gerente DESC NULLS LAST) AS rn FROM lojas WHERE CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1) WHERE CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END IN (SELECT k FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_cidade DESC NULLS LAST, nome_cidade DESC NULLS LAST, uf DESC NULLS LAST) AS rn FROM cidades WHERE CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1))),
seller AS (SELECT k AS id_vendedor, CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END AS id_loja FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_vendedor DESC NULLS LAST, nome DESC NULLS LAST, id_loja DESC NULLS LAST) AS rn FROM vendedores WHERE CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1) WHERE CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END IN (SELECT id_loja FROM store)),
days AS (SELECT DISTINCT d FROM (SELECT CASE WHEN regexp_full_match(trim(data_pedido, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_pedido, ' '), '%d/%m/%Y') AS DATE) END AS d FROM pedidos UNION ALL SELECT CASE WHEN regexp_full_match(trim(data_entrega, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_entrega, ' '), '%d/%m/%Y') AS DATE) END FROM entregas) WHERE d IS NOT NULL),
orders AS (SELECT k AS id_pedido, CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END AS id_cliente, CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END AS id_vendedor,
                  CASE WHEN regexp_full_match(trim(data_pedido, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_pedido, ' '), '%d/%m/%Y') AS DATE) END AS data_pedido, CASE WHEN regexp_full_match(replace(trim(valor_total, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(valor_total, ' '), ',', '.') AS DECIMAL(18,2)) END AS valor_total FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_pedido DESC NULLS LAST, id_cliente DESC NULLS LAST, id_vendedor DESC NULLS LAST, data_pedido DESC NULLS LAST, valor_total DESC NULLS LAST) AS rn FROM pedidos WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)),
items AS (SELECT CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS id_pedido, CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END AS id_produto, CASE WHEN regexp_full_match(replace(trim(quantidade, ' '), ',', '.'), '[+-]?[0-9]+') THEN TRY_CAST(replace(trim(quantidade, ' '), ',', '.') AS INTEGER) END AS q,
                 CASE WHEN regexp_full_match(replace(trim(preco_unitario, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(preco_unitario, ' '), ',', '.') AS DECIMAL(18,2)) END AS p, coalesce(CASE WHEN regexp_full_match(replace(trim(desconto, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(desconto, ' '), ',', '.') AS DECIMAL(10,4)) END, 0) AS r
          FROM itens_pedidos WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END IS NOT NULL),
qty AS (SELECT id_pedido, sum(q) AS t FROM items GROUP BY 1),
dels AS (SELECT CASE WHEN regexp_full_match(trim(id_entrega, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_entrega, ' ') AS INTEGER) END AS id_entrega, CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS id_pedido, CASE WHEN regexp_full_match(trim(data_entrega, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_entrega, ' '), '%d/%m/%Y') AS DATE) END AS data_entrega,
                upper(trim(transportadora, ' ')) AS transportadora, CASE WHEN regexp_full_match(replace(trim(custo_frete, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(custo_frete, ' '), ',', '.') AS DECIMAL(18,2)) END AS custo_frete
         FROM entregas WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL),
fact AS (
  SELECT o.id_pedido AS numero_pedido, o.id_cliente, i.id_produto, s.id_vendedor, s.id_loja, o.data_pedido, d.data_entrega,
         CASE WHEN d.transportadora IS NULL OR d.transportadora = '' THEN 'NÃO INFORMADO' ELSE d.transportadora END AS nome_transportadora,
         i.q AS quantidade, CAST(i.q * i.p AS DECIMAL(18,2)) AS valor_bruto, CAST(i.q * i.p * i.r AS DECIMAL(18,2)) AS valor_desconto,
         CAST(i.q * i.p * (1 - i.r) AS DECIMAL(18,2)) AS valor_liquido,
         CASE WHEN qty.t IS NULL OR qty.t = 0 OR d.custo_frete IS NULL THEN CAST(0 AS DECIMAL(18,2))
              WHEN i.q IS NULL THEN NULL
              ELSE CAST(sign(CAST(d.custo_frete * 100 AS BIGINT) * i.q) * sign(qty.t)
                   * ((2 * abs(CAST(d.custo_frete * 100 AS BIGINT) * i.q) + abs(qty.t)) // (2 * abs(qty.t))) AS DECIMAL(18,0))
                   * CAST(0.01 AS DECIMAL(3,2)) END AS valor_frete,
         CAST(d.data_entrega - o.data_pedido AS INTEGER) AS prazo_entrega_dias,
         d.id_entrega, d.custo_frete, c.sexo, c.sk_faixa_etaria, c.id_cidade AS cidade_cliente
  FROM items i JOIN orders o USING (id_pedido)
  LEFT JOIN dels d USING (id_pedido) LEFT JOIN qty USING (id_pedido)
  JOIN cust2 c ON c.id_cliente = o.id_cliente
  LEFT JOIN seller s ON s.id_vendedor = o.id_vendedor
  WHERE i.id_produto IN (SELECT id_produto FROM prod) AND o.data_pedido IN (SELECT d FROM days)
),
bands AS (SELECT * FROM (VALUES (1, 'Até 17 anos'), (2, '18 a 24 anos'), (3, '25 a 34 anos'), (4, '35 a 44 anos'),
                               (5, '45 a 54 anos'), (6, '55 a 64 anos'), (7, '65 anos ou mais')) AS t(k, descricao))
SELECT b.descricao, f.sexo, CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS valor_liquido,
       count(DISTINCT id_cliente) AS n_clientes, count(*) AS n_linhas
FROM fact f LEFT JOIN bands b ON b.k = f.sk_faixa_etaria GROUP BY 1, 2
