-- monthly revenue growth
, m AS (
    SELECT date_trunc('month', date_id) AS ms, sum(CAST(order_amount AS DECIMAL(38,10))) AS rev FROM completed GROUP BY ALL
)
SELECT CAST(year(a.ms) AS INTEGER) AS year, CAST(month(a.ms) AS INTEGER) AS month, CAST(a.rev AS DOUBLE) AS revenue,
       CAST(b.rev AS DOUBLE) AS previous_revenue,
       CASE WHEN b.rev <> 0 THEN CAST(a.rev - b.rev AS DOUBLE) * 100.0 / CAST(b.rev AS DOUBLE) END AS growth_pct
FROM m a LEFT JOIN m b ON b.ms = a.ms - INTERVAL 1 MONTH
