-- Raw carrier names keyed by the number in their first three characters.
WITH n AS (SELECT DISTINCT transportadora AS nome_transportadora FROM entregas WHERE transportadora IS NOT NULL),
k AS (SELECT nome_transportadora, CASE WHEN regexp_full_match(trim(substr(nome_transportadora, 1, 3), ' '), '[+-]?[0-9]+')
                                        THEN TRY_CAST(trim(substr(nome_transportadora, 1, 3), ' ') AS INTEGER) END AS id_transportadora FROM n)
SELECT nome_transportadora, id_transportadora,
       CASE WHEN id_transportadora IS NULL THEN 'not_numeric'
            WHEN count(*) OVER (PARTITION BY id_transportadora) > 1 THEN 'duplicate_key' ELSE 'ok' END AS status
FROM k
