-- Presentation age group from the calendar-year difference to 2025-04-01.

SELECT id_cliente, nasc AS data_nascimento,
       CASE WHEN nasc IS NULL THEN 0 WHEN 2025 - year(nasc) <= 18 THEN 1 WHEN 2025 - year(nasc) <= 30 THEN 2
            WHEN 2025 - year(nasc) <= 50 THEN 3 ELSE 4 END AS id_fx_etaria
FROM (SELECT k AS id_cliente, upper(trim(nome, ' ')) AS nome_cliente, CASE WHEN regexp_full_match(trim(data_nascimento, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_nascimento, ' '), '%d/%m/%Y') AS DATE) END AS nasc, CASE WHEN upper(trim(sexo, ' ')) IN ('M','F') THEN upper(trim(sexo, ' ')) END AS sexo, CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END AS id_cidade FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_cliente DESC NULLS LAST, nome DESC NULLS LAST, data_nascimento DESC NULLS LAST, sexo DESC NULLS LAST, id_cidade DESC NULLS LAST) AS rn FROM clientes WHERE CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1))
