-- flatten order documents
SELECT file_name, received_at, CAST(position AS INTEGER) AS position,
       order_id_text AS order_id, customer_text AS customer_id, product_id,
       e ->> '$.order_amount' AS order_amount, currency, status_text AS status,
       ts_text AS order_timestamp, city_text AS city
FROM order_text
