-- kpi cart abandonment rate
SELECT count(*) FILTER (WHERE status = 'CANCELLED') * 100.0 / nullif(count(*), 0) AS cart_abandonment_rate FROM fact_orders
