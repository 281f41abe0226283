-- kpi daily revenue
SELECT date_id, CAST(sum(CAST(order_amount AS DECIMAL(38,10))) AS DOUBLE) AS daily_revenue
FROM completed GROUP BY date_id ORDER BY date_id
