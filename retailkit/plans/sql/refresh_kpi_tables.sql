SELECT 'total_revenue' AS kpi, CAST(NULL AS VARCHAR) AS item, CAST(NULL AS BIGINT) AS orders, CAST(total_revenue AS DOUBLE) AS value FROM (
-- kpi total revenue
SELECT CAST(sum(CAST(order_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue FROM completed)
UNION ALL
SELECT 'customer_lifetime_value' AS kpi, CAST(customer_id AS VARCHAR) AS item, CAST(NULL AS BIGINT) AS orders, CAST(customer_lifetime_value AS DOUBLE) AS value FROM (
-- kpi customer lifetime value
SELECT customer_id, CAST(sum(CAST(order_amount AS DECIMAL(38,10))) AS DOUBLE) AS customer_lifetime_value
FROM completed GROUP BY customer_id ORDER BY customer_lifetime_value DESC NULLS LAST, customer_id ASC NULLS FIRST)
UNION ALL
SELECT 'top_products' AS kpi, CAST(product_name AS VARCHAR) AS item, CAST(total_orders AS BIGINT) AS orders, CAST(revenue AS DOUBLE) AS value FROM (
-- kpi top products
SELECT p.product_name, count(*) AS total_orders, CAST(sum(CAST(f.order_amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM completed f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.product_name ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 10)
UNION ALL
SELECT 'daily_revenue' AS kpi, CAST(date_id AS VARCHAR) AS item, CAST(NULL AS BIGINT) AS orders, CAST(daily_revenue AS DOUBLE) AS value FROM (
-- kpi daily revenue
SELECT date_id, CAST(sum(CAST(order_amount AS DECIMAL(38,10))) AS DOUBLE) AS daily_revenue
FROM completed GROUP BY date_id ORDER BY date_id)
UNION ALL
SELECT 'conversion_rate' AS kpi, CAST(NULL AS VARCHAR) AS item, CAST(NULL AS BIGINT) AS orders, CAST(conversion_rate AS DOUBLE) AS value FROM (
-- kpi conversion rate
SELECT count(*) FILTER (WHERE status = 'COMPLETED') * 100.0 / nullif(count(*), 0) AS conversion_rate FROM fact_orders)
UNION ALL
SELECT 'cart_abandonment_rate' AS kpi, CAST(NULL AS VARCHAR) AS item, CAST(NULL AS BIGINT) AS orders, CAST(cart_abandonment_rate AS DOUBLE) AS value FROM (
-- kpi cart abandonment rate
SELECT count(*) FILTER (WHERE status = 'CANCELLED') * 100.0 / nullif(count(*), 0) AS cart_abandonment_rate FROM fact_orders)
UNION ALL
SELECT 'revenue_by_country' AS kpi, CAST(country AS VARCHAR) AS item, CAST(NULL AS BIGINT) AS orders, CAST(revenue AS DOUBLE) AS value FROM (
-- kpi revenue by country
SELECT c.country, CAST(sum(CAST(f.order_amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM completed f JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY c.country ORDER BY revenue DESC NULLS LAST, country ASC NULLS FIRST)
UNION ALL
SELECT 'payment_method_mix' AS kpi, CAST(payment_method AS VARCHAR) AS item, CAST(total_orders AS BIGINT) AS orders, CAST(revenue AS DOUBLE) AS value FROM (
-- kpi payment method mix
SELECT payment_method, count(*) AS total_orders, CAST(sum(CAST(order_amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM fact_orders GROUP BY payment_method ORDER BY revenue DESC NULLS LAST, payment_method ASC NULLS FIRST)
UNION ALL
SELECT 'avg_delivery_days' AS kpi, CAST(NULL AS VARCHAR) AS item, CAST(NULL AS BIGINT) AS orders, CAST(avg_delivery_days AS DOUBLE) AS value FROM (
-- kpi avg delivery days
SELECT avg(delivery_date - CAST(order_timestamp AS DATE)) AS avg_delivery_days
FROM fact_orders WHERE delivery_date IS NOT NULL)
