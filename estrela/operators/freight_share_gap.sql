-- Each delivery's freight against its allocated shares and the shares in the fact.
WITH orders AS (SELECT k AS id_pedido, CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END AS id_cliente, CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END AS id_vendedor,
                  CASE WHEN regexp_full_match(trim(data_pedido, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_pedido, ' '), '%d/%m/%Y') AS DATE) END AS data_pedido, CASE WHEN regexp_full_match(replace(trim(valor_total, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(valor_total, ' '), ',', '.') AS DECIMAL(18,2)) END AS valor_total FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_pedido DESC NULLS LAST, id_cliente DESC NULLS LAST, id_vendedor DESC NULLS LAST, data_pedido DESC NULLS LAST, valor_total DESC NULLS LAST) AS rn FROM pedidos WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)),
items AS (SELECT CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS id_pedido, CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END AS id_produto, CASE WHEN regexp_full_match(replace(trim(quantidade, ' '), ',', '.'), '[+-]?[0-9]+') THEN TRY_CAST(replace(trim(quantidade, ' '), ',', '.') AS INTEGER) END AS quantidade,
                 CASE WHEN regexp_full_match(replace(trim(preco_unitario, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(preco_unitario, ' '), ',', '.') AS DECIMAL(18,2)) END AS preco_unitario, coalesce(CASE WHEN regexp_full_match(replace(trim(desconto, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(desconto, ' '), ',', '.') AS DECIMAL(10,4)) END, 0) AS desconto
          FROM itens_pedidos WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END IS NOT NULL),
qty AS (SELECT id_pedido, CAST(sum(quantidade) AS BIGINT) AS qtde_total FROM items GROUP BY 1),
dels AS (SELECT CASE WHEN regexp_full_match(trim(id_entrega, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_entrega, ' ') AS INTEGER) END AS id_entrega, CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS id_pedido, CASE WHEN regexp_full_match(trim(data_entrega, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_entrega, ' '), '%d/%m/%Y') AS DATE) END AS data_entrega,
                upper(trim(transportadora, ' ')) AS transportadora, CASE WHEN regexp_full_match(replace(trim(custo_frete, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(custo_frete, ' '), ',', '.') AS DECIMAL(18,2)) END AS custo_frete
         FROM entregas WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL),
base AS (SELECT i.id_pedido, i.id_produto, i.quantidade, i.preco_unitario, i.desconto, o.id_cliente, o.id_vendedor, o.data_pedido,
                o.valor_total, d.id_entrega, d.data_entrega, d.transportadora, d.custo_frete, q.qtde_total
         FROM items i JOIN orders o USING (id_pedido) LEFT JOIN dels d USING (id_pedido) LEFT JOIN qty q USING (id_pedido)),
alloc AS (SELECT *, CAST(CASE WHEN qtde_total IS NULL OR qtde_total = 0 OR custo_frete IS NULL THEN 0
              WHEN quantidade IS NULL THEN NULL
              ELSE CAST(sign(CAST(custo_frete * 100 AS BIGINT) * quantidade) * sign(qtde_total)
                   * ((2 * abs(CAST(custo_frete * 100 AS BIGINT) * quantidade) + abs(qtde_total)) // (2 * abs(qtde_total))) AS DECIMAL(18,0))
                   * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(18,2)) AS valor_frete FROM base),
cli AS (SELECT DISTINCT k AS id FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_cliente DESC NULLS LAST, nome DESC NULLS LAST, data_nascimento DESC NULLS LAST, sexo DESC NULLS LAST, id_cidade DESC NULLS LAST) AS rn FROM clientes WHERE CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)),
prod AS (SELECT DISTINCT k AS id FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_produto DESC NULLS LAST, nome DESC NULLS LAST, categoria DESC NULLS LAST, marca DESC NULLS LAST, preco_unitario DESC NULLS LAST) AS rn FROM produtos WHERE CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)),
days AS (SELECT DISTINCT d FROM (SELECT CASE WHEN regexp_full_match(trim(data_pedido, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_pedido, ' '), '%d/%m/%Y') AS DATE) END AS d FROM pedidos UNION ALL SELECT CASE WHEN regexp_full_match(trim(data_entrega, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_entrega, ' '), '%d/%m/%Y') AS DATE) END FROM entregas) WHERE d IS NOT NULL),
infact AS (SELECT * FROM alloc WHERE id_cliente IN (SELECT id FROM cli) AND id_produto IN (SELECT id FROM prod)
           AND data_pedido IN (SELECT d FROM days)),
fr AS (SELECT id_pedido, id_entrega, CAST(sum(custo_frete) AS DECIMAL(28,2)) AS custo_frete FROM dels
       WHERE custo_frete IS NOT NULL AND id_pedido IN (SELECT id_pedido FROM base) GROUP BY 1, 2),
al AS (SELECT id_pedido, id_entrega, CAST(sum(valor_frete) AS DECIMAL(28,2)) AS allocated FROM alloc GROUP BY 1, 2),
fa AS (SELECT id_pedido, id_entrega, CAST(sum(valor_frete) AS DECIMAL(28,2)) AS in_fact FROM infact GROUP BY 1, 2)
SELECT fr.id_pedido, fr.id_entrega, fr.custo_frete, al.allocated, coalesce(fa.in_fact, 0) AS in_fact,
       CAST(fr.custo_frete - coalesce(fa.in_fact, 0) AS DECIMAL(28,2)) AS gap
FROM fr LEFT JOIN al ON al.id_pedido = fr.id_pedido AND al.id_entrega IS NOT DISTINCT FROM fr.id_entrega
LEFT JOIN fa ON fa.id_pedido = fr.id_pedido AND fa.id_entrega IS NOT DISTINCT FROM fr.id_entrega
