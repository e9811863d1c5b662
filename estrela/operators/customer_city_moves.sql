-- Re-sent customers whose city changed between consecutive batch versions.
WITH v AS (SELECT * EXCLUDE (rn) FROM (SELECT CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END AS id_cliente, batch_id, CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END AS id_cidade,
             row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END, batch_id ORDER BY id_cliente DESC NULLS LAST, nome DESC NULLS LAST, data_nascimento DESC NULLS LAST, sexo DESC NULLS LAST, id_cidade DESC NULLS LAST) AS rn
           FROM clientes WHERE CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1),
l AS (SELECT *, lag(id_cidade) OVER (PARTITION BY id_cliente ORDER BY batch_id) AS id_cidade_anterior,
             row_number() OVER (PARTITION BY id_cliente ORDER BY batch_id) AS n FROM v)
SELECT id_cliente, batch_id, id_cidade_anterior, id_cidade AS id_cidade_nova FROM l
WHERE n > 1 AND id_cidade IS DISTINCT FROM id_cidade_anterior
