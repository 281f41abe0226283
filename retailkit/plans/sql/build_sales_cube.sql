-- over build_fact_orders_as_of
, sales AS (
    SELECT CAST(date_trunc('month', order_timestamp) AS DATE) AS month, country, category, order_id, customer_id, order_amount
    FROM build_fact_orders_as_of WHERE status = 'COMPLETED'
)
SELECT concat_ws(',', CASE grouping(month) WHEN 0 THEN 'month' END, CASE grouping(country) WHEN 0 THEN 'country' END,
                 CASE grouping(category) WHEN 0 THEN 'category' END) AS level,
       month, country, category, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers, sum(order_amount) AS revenue
FROM sales GROUP BY CUBE (month, country, category)
