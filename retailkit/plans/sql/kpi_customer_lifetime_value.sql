-- kpi customer lifetime value
SELECT customer_id, CAST(sum(CAST(order_amount AS DECIMAL(38,10))) AS DOUBLE) AS customer_lifetime_value
FROM completed GROUP BY customer_id ORDER BY customer_lifetime_value DESC NULLS LAST, customer_id ASC NULLS FIRST
