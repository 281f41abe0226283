-- build fact orders
SELECT * FROM fact_orders
