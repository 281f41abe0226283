-- kpi avg delivery days
SELECT avg(delivery_date - CAST(order_timestamp AS DATE)) AS avg_delivery_days
FROM fact_orders WHERE delivery_date IS NOT NULL
