-- Presentation managers keyed by the raw manager id text.
SELECT id_gerente, nome_gerente FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_gerente ORDER BY batch_id DESC, id_gerente DESC NULLS LAST, nome_gerente DESC NULLS LAST) AS rn FROM gerentes WHERE id_gerente IS NOT NULL) WHERE rn = 1)
