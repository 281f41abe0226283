-- kpi payment method mix
SELECT payment_method, count(*) AS total_orders, CAST(sum(CAST(order_amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM fact_orders GROUP BY payment_method ORDER BY revenue DESC NULLS LAST, payment_method ASC NULLS FIRST
