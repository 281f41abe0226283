-- kpi total revenue
SELECT CAST(sum(CAST(order_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue FROM completed
