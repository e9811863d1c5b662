-- Completed age at 2024-12-31 and its band for every current customer.

SELECT id_cliente, nasc AS data_nascimento, idade, CASE WHEN idade BETWEEN 0 AND 17 THEN 1 WHEN idade BETWEEN 18 AND 24 THEN 2 WHEN idade BETWEEN 25 AND 34 THEN 3 WHEN idade BETWEEN 35 AND 44 THEN 4 WHEN idade BETWEEN 45 AND 54 THEN 5 WHEN idade BETWEEN 55 AND 64 THEN 6 WHEN idade >= 65 THEN 7 END AS sk_faixa_etaria FROM (SELECT *, CAST(year(DATE '2024-12-31') - year(nasc) - CASE WHEN nasc + to_years(CAST(year(DATE '2024-12-31') - year(nasc) AS INTEGER)) > DATE '2024-12-31' THEN 1 ELSE 0 END AS INTEGER) AS idade FROM (SELECT k AS id_cliente, upper(trim(nome, ' ')) AS nome_cliente, CASE WHEN regexp_full_match(trim(data_nascimento, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_nascimento, ' '), '%d/%m/%Y') AS DATE) END AS nasc, CASE WHEN upper(trim(sexo, ' ')) IN ('M','F') THEN upper(trim(sexo, ' ')) END AS sexo, CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END AS id_cidade FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_cliente DESC NULLS LAST, nome DESC NULLS LAST, data_nascimento DESC NULLS LAST, sexo DESC NULLS LAST, id_cidade DESC NULLS LAST) AS rn FROM clientes WHERE CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)))
