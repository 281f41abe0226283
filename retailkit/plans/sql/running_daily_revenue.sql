-- running daily revenue
, d AS (SELECT date_id, sum(CAST(order_amount AS DECIMAL(38,10))) AS rev FROM completed GROUP BY ALL)
SELECT date_id, CAST(rev AS DOUBLE) AS daily_revenue,
       CAST(sum(rev) OVER (ORDER BY date_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_revenue
FROM d
