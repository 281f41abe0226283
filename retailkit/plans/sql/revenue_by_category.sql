-- revenue by category
SELECT p.category, count(*) AS orders, CAST(sum(CAST(f.order_amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM completed f JOIN dim_products p ON f.product_id = p.product_id GROUP BY p.category
