-- delivery days by city
SELECT city, count(*) AS deliveries, avg(delivery_date - CAST(order_timestamp AS DATE)) AS avg_days,
       CAST(max(delivery_date - CAST(order_timestamp AS DATE)) AS INTEGER) AS max_days
FROM valid_orders WHERE order_timestamp IS NOT NULL AND delivery_date IS NOT NULL GROUP BY city
