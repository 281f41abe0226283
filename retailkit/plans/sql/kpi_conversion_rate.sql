-- kpi conversion rate
SELECT count(*) FILTER (WHERE status = 'COMPLETED') * 100.0 / nullif(count(*), 0) AS conversion_rate FROM fact_orders
