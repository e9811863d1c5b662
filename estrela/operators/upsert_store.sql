-- Presentation stores: current rows, raw city id text.
SELECT k AS id_loja, nome AS nome_loja, id_cidade FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_loja DESC NULLS LAST, nome DESC NULLS LAST, id_cidade DESC NULLS LAST, gerente DESC NULLS LAST) AS rn FROM lojas WHERE CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)
