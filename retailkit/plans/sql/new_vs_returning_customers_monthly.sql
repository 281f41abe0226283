-- new vs returning customers monthly
, m AS (
    SELECT customer_id, date_trunc('month', date_id) AS ms, sum(CAST(order_amount AS DECIMAL(38,10))) AS rev
    FROM completed WHERE customer_id IS NOT NULL GROUP BY ALL
), t AS (
    SELECT *, ms = min(ms) OVER (PARTITION BY customer_id) AS is_new FROM m
)
SELECT CAST(year(ms) AS INTEGER) AS year, CAST(month(ms) AS INTEGER) AS month,
       count(*) FILTER (WHERE is_new) AS new_customers,
       CAST(sum(rev) FILTER (WHERE is_new) AS DOUBLE) AS new_revenue,
       count(*) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(sum(rev) FILTER (WHERE NOT is_new) AS DOUBLE) AS returning_revenue
FROM t GROUP BY ms
