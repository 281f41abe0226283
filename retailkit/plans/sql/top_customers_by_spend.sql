-- top customers by spend
SELECT customer_id, count(*) AS orders, CAST(sum(CAST(order_amount AS DECIMAL(38,10))) AS DOUBLE) AS spend
FROM completed WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY spend DESC NULLS LAST, customer_id LIMIT 10
