-- order status counts
SELECT status, count(*) AS orders, CAST(sum(CAST(order_amount AS DECIMAL(38,10))) AS DOUBLE) AS amount
FROM fact_orders GROUP BY status
