-- Presentation sellers with the raw manager text of their current store.
SELECT v.k AS id_vendedor, v.nome AS nome_vendedor, l.gerente AS id_gerente
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_vendedor DESC NULLS LAST, nome DESC NULLS LAST, id_loja DESC NULLS LAST) AS rn FROM vendedores WHERE CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1) v LEFT JOIN (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_loja DESC NULLS LAST, nome DESC NULLS LAST, id_cidade DESC NULLS LAST, gerente DESC NULLS LAST) AS rn FROM lojas WHERE CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1) l ON l.k = CASE WHEN regexp_full_match(trim(v.id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(v.id_loja, ' ') AS INTEGER) END
