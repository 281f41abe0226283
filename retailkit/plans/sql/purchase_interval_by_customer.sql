-- purchase interval by customer
SELECT customer_id, count(*) AS orders, min(order_timestamp) AS first_order, max(order_timestamp) AS last_order,
       CASE WHEN count(*) > 1
            THEN (epoch_us(max(order_timestamp)) - epoch_us(min(order_timestamp))) / 86400000000.0 / (count(*) - 1) END AS avg_days_between
FROM completed WHERE customer_id IS NOT NULL GROUP BY customer_id
