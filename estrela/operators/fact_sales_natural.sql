-- Presentation sales fact on natural keys; rows without a sale date are reported apart.
WITH orders AS (SELECT k AS id_pedido, CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END AS id_cliente, CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END AS id_vendedor,
                  CASE WHEN regexp_full_match(trim(data_pedido, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_pedido, ' '), '%d/%m/%Y') AS DATE) END AS data_pedido FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_pedido DESC NULLS LAST, id_cliente DESC NULLS LAST, id_vendedor DESC NULLS LAST, data_pedido DESC NULLS LAST, valor_total DESC NULLS LAST) AS rn FROM pedidos WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)),
items AS (SELECT CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS id_pedido, CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END AS id_produto, CASE WHEN regexp_full_match(replace(trim(quantidade, ' '), ',', '.'), '[+-]?[0-9]+') THEN TRY_CAST(replace(trim(quantidade, ' '), ',', '.') AS INTEGER) END AS quantidade,
                 CASE WHEN regexp_full_match(replace(trim(preco_unitario, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(preco_unitario, ' '), ',', '.') AS DECIMAL(18,2)) END AS preco_unitario, CASE WHEN regexp_full_match(replace(trim(desconto, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(desconto, ' '), ',', '.') AS DECIMAL(10,4)) END AS desconto
          FROM itens_pedidos WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END IS NOT NULL),
cust AS (SELECT k AS id_cliente, id_cidade, CASE WHEN regexp_full_match(trim(data_nascimento, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_nascimento, ' '), '%d/%m/%Y') AS DATE) END AS nasc FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_cliente DESC NULLS LAST, nome DESC NULLS LAST, data_nascimento DESC NULLS LAST, sexo DESC NULLS LAST, id_cidade DESC NULLS LAST) AS rn FROM clientes WHERE CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)),
dels AS (SELECT CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS id_pedido, CASE WHEN regexp_full_match(trim(data_entrega, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_entrega, ' '), '%d/%m/%Y') AS DATE) END AS data_entrega, transportadora FROM entregas WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL),
sellers AS (SELECT k AS id_vendedor, CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END AS id_loja FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_vendedor DESC NULLS LAST, nome DESC NULLS LAST, id_loja DESC NULLS LAST) AS rn FROM vendedores WHERE CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)),
stores AS (SELECT k AS id_loja, id_cidade, gerente FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_loja DESC NULLS LAST, nome DESC NULLS LAST, id_cidade DESC NULLS LAST, gerente DESC NULLS LAST) AS rn FROM lojas WHERE CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)),
names AS (SELECT DISTINCT transportadora AS n FROM entregas WHERE transportadora IS NOT NULL),
keyed AS (SELECT n, CASE WHEN regexp_full_match(trim(substr(n, 1, 3), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(n, 1, 3), ' ') AS INTEGER) END AS k FROM names),
ok AS (SELECT n, k FROM keyed WHERE k IS NOT NULL AND k IN (SELECT k FROM keyed WHERE k IS NOT NULL GROUP BY k HAVING count(*) = 1)),
fact AS (
  SELECT o.data_pedido AS dt_venda, d.data_entrega AS dt_envio, d.data_entrega AS dt_entrega, o.id_cliente,
         CAST(CASE WHEN c.id_cliente IS NULL OR c.nasc IS NULL THEN 0 WHEN 2025 - year(c.nasc) <= 18 THEN 1 WHEN 2025 - year(c.nasc) <= 30 THEN 2
              WHEN 2025 - year(c.nasc) <= 50 THEN 3 ELSE 4 END AS INTEGER) AS id_fx_etaria,
         c.id_cidade AS id_cidade_cli, i.id_produto, o.id_vendedor, st.id_loja, st.id_cidade AS id_cidade_loja, st.gerente AS id_gerente,
         ok.k AS id_transporte, i.quantidade, CAST(i.quantidade * i.preco_unitario AS DECIMAL(14,2)) AS valor_total,
         CAST(NULL AS DECIMAL(14,2)) AS valor_frete, CAST(i.desconto AS DECIMAL(14,2)) AS valor_desconto
  FROM items i JOIN orders o USING (id_pedido)
  LEFT JOIN cust c ON c.id_cliente = o.id_cliente
  LEFT JOIN dels d ON d.id_pedido = o.id_pedido
  LEFT JOIN sellers s ON s.id_vendedor = o.id_vendedor
  LEFT JOIN stores st ON st.id_loja = s.id_loja
  LEFT JOIN ok ON ok.n = d.transportadora
)
SELECT * FROM fact WHERE dt_venda IS NOT NULL
