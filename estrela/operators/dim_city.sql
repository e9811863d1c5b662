-- City dimension over current city rows, keys in id order.
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS sk_cidade, k AS id_cidade,
       upper(trim(nome_cidade, ' ')) AS nome_cidade, upper(trim(uf, ' ')) AS uf, CASE WHEN upper(trim(uf, ' ')) IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'Norte' WHEN upper(trim(uf, ' ')) IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste' WHEN upper(trim(uf, ' ')) IN ('DF', 'GO', 'MS', 'MT') THEN 'Centro-Oeste' WHEN upper(trim(uf, ' ')) IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste' WHEN upper(trim(uf, ' ')) IN ('PR', 'RS', 'SC') THEN 'Sul' ELSE 'Não informado' END AS regiao
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END AS k, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END ORDER BY batch_id DESC, id_cidade DESC NULLS LAST, nome_cidade DESC NULLS LAST, uf DESC NULLS LAST) AS rn FROM cidades WHERE CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END IS NOT NULL) WHERE rn = 1)
