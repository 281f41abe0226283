-- average order value by country
SELECT c.country, count(*) AS orders,
       CAST(sum(CAST(f.order_amount AS DECIMAL(38,10))) / count(*) AS DOUBLE) AS avg_order_value
FROM completed f JOIN dim_customers c ON f.customer_id = c.customer_id GROUP BY c.country
