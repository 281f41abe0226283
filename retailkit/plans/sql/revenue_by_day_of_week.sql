-- revenue by day of week
SELECT strftime(date_id, '%a') AS day_name, count(*) AS orders,
       CAST(sum(CAST(order_amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM completed GROUP BY ALL
