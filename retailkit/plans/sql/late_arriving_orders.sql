-- late arriving orders
SELECT order_id, order_timestamp, received_at,
       (epoch_us(received_at) - epoch_us(order_timestamp)) / 3600000000.0 AS delay_hours
FROM valid_orders
WHERE order_timestamp IS NOT NULL AND epoch_us(received_at) - epoch_us(order_timestamp) > 86400000000
