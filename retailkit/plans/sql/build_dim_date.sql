-- build dim date
SELECT DISTINCT CAST(order_timestamp AS DATE) AS date_id,
       CAST(year(order_timestamp) AS INTEGER) AS year, CAST(month(order_timestamp) AS INTEGER) AS month,
       CAST(day(order_timestamp) AS INTEGER) AS day, strftime(order_timestamp, '%a') AS day_name
FROM valid_orders WHERE order_timestamp IS NOT NULL
