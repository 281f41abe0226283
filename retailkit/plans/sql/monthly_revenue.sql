-- monthly revenue
SELECT CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month, count(*) AS orders,
       CAST(sum(CAST(order_amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM completed GROUP BY ALL
