-- Presentation cities keyed by the raw city id text.
SELECT id_cidade, nome_cidade, uf FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cidade ORDER BY batch_id DESC, id_cidade DESC NULLS LAST, nome_cidade DESC NULLS LAST, uf DESC NULLS LAST) AS rn FROM cidades WHERE id_cidade IS NOT NULL) WHERE rn = 1)
