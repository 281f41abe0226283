-- live kpi snapshot
SELECT CAST(sum(CAST(order_amount AS DECIMAL(38,10))) FILTER (WHERE status = 'COMPLETED') AS DOUBLE) AS total_revenue,
       count(*) FILTER (WHERE status = 'COMPLETED') * 100.0 / nullif(count(*), 0) AS conversion_rate,
       count(*) FILTER (WHERE status = 'CANCELLED') * 100.0 / nullif(count(*), 0) AS cart_abandonment_rate,
       count(*) AS orders
FROM live_fact
