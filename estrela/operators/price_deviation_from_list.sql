-- Charged line prices against the product list price.
WITH prod AS (SELECT k AS id_produto, trim(nome, ' ') AS nome_produto, trim(categoria, ' ') AS categoria, upper(trim(marca, ' ')) AS marca, CASE WHEN regexp_full_match(replace(trim(preco_unitario, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(preco_unitario, ' '), ',', '.') AS DECIMAL(18,2)) END AS preco_lista FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_produto DESC NULLS LAST, nome DESC NULLS LAST, categoria DESC NULLS LAST, marca DESC NULLS LAST, preco_unitario DESC NULLS LAST) AS rn FROM produtos WHERE CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)),
l AS (SELECT CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END AS id_produto, CASE WHEN regexp_full_match(replace(trim(preco_unitario, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(preco_unitario, ' '), ',', '.') AS DECIMAL(18,2)) END AS p FROM itens_pedidos
      WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END IS NOT NULL)
SELECT l.id_produto, pr.preco_lista, count(*) AS n_lines, CAST(sum(l.p) / count(*) AS DOUBLE) AS avg_price,
       count(*) FILTER (WHERE l.p < pr.preco_lista) AS n_below, count(*) FILTER (WHERE l.p > pr.preco_lista) AS n_above
FROM l JOIN prod pr USING (id_produto) WHERE l.p IS NOT NULL AND pr.preco_lista IS NOT NULL GROUP BY 1, 2
