-- Presentation products: current rows, raw text kept.
SELECT k AS id_produto, nome AS nome_produto, marca, categoria FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_produto DESC NULLS LAST, nome DESC NULLS LAST, categoria DESC NULLS LAST, marca DESC NULLS LAST, preco_unitario DESC NULLS LAST) AS rn FROM produtos WHERE CASE WHEN regexp_full_match(trim(id_produto, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_produto, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)
