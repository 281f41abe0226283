-- negative delivery spans
SELECT order_id, date_id, delivery_date, CAST(delivery_date - CAST(order_timestamp AS DATE) AS INTEGER) AS days
FROM fact_orders WHERE delivery_date < CAST(order_timestamp AS DATE)
