-- Integer ids written in several distinct text forms.
SELECT 'cidades.id_cidade' AS coluna, id, count(*) AS n_forms, list_sort(list(form)) AS forms FROM (SELECT DISTINCT id_cidade AS form, CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END AS id FROM cidades WHERE id_cidade IS NOT NULL) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'lojas.id_loja' AS coluna, id, count(*) AS n_forms, list_sort(list(form)) AS forms FROM (SELECT DISTINCT id_loja AS form, CASE WHEN regexp_full_match(trim(id_loja, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_loja, ' ') AS INTEGER) END AS id FROM lojas WHERE id_loja IS NOT NULL) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'lojas.id_cidade' AS coluna, id, count(*) AS n_forms, list_sort(list(form)) AS forms FROM (SELECT DISTINCT id_cidade AS form, CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END AS id FROM lojas WHERE id_cidade IS NOT NULL) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'clientes.id_cidade' AS coluna, id, count(*) AS n_forms, list_sort(list(form)) AS forms FROM (SELECT DISTINCT id_cidade AS form, CASE WHEN regexp_full_match(trim(id_cidade, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cidade, ' ') AS INTEGER) END AS id FROM clientes WHERE id_cidade IS NOT NULL) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
