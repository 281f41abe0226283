-- revenue by gender
SELECT c.gender, count(*) AS orders, CAST(sum(CAST(f.order_amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM completed f JOIN dim_customers c ON f.customer_id = c.customer_id GROUP BY c.gender
