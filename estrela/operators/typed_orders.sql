-- Order feed rows typed by the shared parsing rules; rows without an integer order id are dropped.
SELECT CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END AS id_pedido, CASE WHEN regexp_full_match(trim(id_cliente, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_cliente, ' ') AS INTEGER) END AS id_cliente, CASE WHEN regexp_full_match(trim(id_vendedor, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_vendedor, ' ') AS INTEGER) END AS id_vendedor,
       CASE WHEN regexp_full_match(trim(data_pedido, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(data_pedido, ' '), '%d/%m/%Y') AS DATE) END AS data_pedido, CASE WHEN regexp_full_match(replace(trim(valor_total, ' '), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(valor_total, ' '), ',', '.') AS DECIMAL(18,2)) END AS valor_total, batch_id
FROM pedidos WHERE CASE WHEN regexp_full_match(trim(id_pedido, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_pedido, ' ') AS INTEGER) END IS NOT NULL
