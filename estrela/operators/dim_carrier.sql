-- Carrier dimension: the unknown member as key 1, then distinct normalised names in code point order.
SELECT 1 AS sk_transporte, 'NÃO INFORMADO' AS nome_transportadora
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY n) + 1 AS INTEGER), n FROM (
  SELECT DISTINCT upper(trim(transportadora, ' ')) AS n FROM entregas
  WHERE transportadora IS NOT NULL AND upper(trim(transportadora, ' ')) NOT IN ('', 'NÃO INFORMADO')
)
