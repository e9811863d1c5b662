-- Deliveries typed with normalised carrier names; rows without an integer order id are dropped.
SELECT CASE WHEN regexp_full_match(trim(id_entrega, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_entrega, ' ') AS INTEGER) END AS id_entrega, CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS id_pedido, CASE WHEN regexp_full_match(trim(data_entrega, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_entrega, ' '), '%d/%m/%Y') AS DATE) END AS data_entrega,
       upper(trim(transportadora, ' ')) AS transportadora, CASE WHEN regexp_full_match(replace(trim(custo_frete, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(custo_frete, ' '), ',', '.') AS DECIMAL(18,2)) END AS custo_frete, batch_id
FROM entregas WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL
