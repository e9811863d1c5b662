-- Calendar over every parsable order and delivery date; weeks start on Sunday and week 1 holds 1 January.
WITH d AS (
  SELECT DISTINCT data FROM (
    SELECT CASE WHEN regexp_full_match(trim(data_pedido, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_pedido, ' '), '%d/%m/%Y') AS DATE) END AS data FROM pedidos
    UNION ALL SELECT CASE WHEN regexp_full_match(trim(data_entrega, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_entrega, ' '), '%d/%m/%Y') AS DATE) END FROM entregas
  ) WHERE data IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY data) AS INTEGER) AS sk_data, data,
       CAST(year(data) AS INTEGER) AS ano, CASE WHEN month(data) <= 6 THEN 1 ELSE 2 END AS semestre,
       CAST(quarter(data) AS INTEGER) AS trimestre, CAST(month(data) AS INTEGER) AS mes,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(data)] AS nome_mes, CAST(day(data) AS INTEGER) AS dia,
       CAST(dayofweek(data) + 1 AS INTEGER) AS dia_semana, ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado'][dayofweek(data) + 1] AS nome_dia,
       CAST(floor((dayofyear(data) + dayofweek(date_trunc('year', data)) + 1 - 2) / 7) + 1 AS INTEGER) AS semana_ano,
       dayofweek(data) IN (0, 6) AS fim_de_semana
FROM d
