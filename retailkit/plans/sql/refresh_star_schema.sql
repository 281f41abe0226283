-- refresh star schema
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_date', count(DISTINCT CAST(order_timestamp AS DATE)) FROM valid_orders
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
