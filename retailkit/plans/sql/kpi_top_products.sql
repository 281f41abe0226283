-- kpi top products
SELECT p.product_name, count(*) AS total_orders, CAST(sum(CAST(f.order_amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM completed f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.product_name ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 10
