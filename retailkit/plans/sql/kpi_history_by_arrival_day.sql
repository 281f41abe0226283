-- kpi history by arrival day: orders_clean rebuilt as of the end of every arrival date
, arrival_days AS (
    SELECT DISTINCT CAST(timezone('UTC', received_at) AS DATE) AS arrival_date FROM order_docs
), state_as_of AS (
    SELECT d.arrival_date AS as_of, v.order_id, v.status, v.order_amount
    FROM arrival_days d
    JOIN orders_per_file v ON CAST(timezone('UTC', v.received_at) AS DATE) <= d.arrival_date
    QUALIFY row_number() OVER (PARTITION BY d.arrival_date, v.order_id
                               ORDER BY v.received_at DESC, v.file_name DESC) = 1
), fact_as_of AS (
    SELECT s.as_of, s.status, s.order_amount
    FROM state_as_of s JOIN orders_first f USING (order_id)
    WHERE f.order_timestamp IS NOT NULL
    UNION ALL
    SELECT d.arrival_date, c.status, c.order_amount
    FROM arrival_days d
    JOIN orders_changes c ON c.order_id IS NULL AND c.order_timestamp IS NOT NULL
         AND CAST(timezone('UTC', c.received_at) AS DATE) <= d.arrival_date
)
SELECT d.arrival_date,
       CAST(sum(CAST(f.order_amount AS DECIMAL(38,10))) FILTER (WHERE f.status = 'COMPLETED') AS DOUBLE) AS total_revenue,
       count(f.as_of) FILTER (WHERE f.status = 'COMPLETED') * 100.0 / nullif(count(f.as_of), 0) AS conversion_rate,
       count(f.as_of) FILTER (WHERE f.status = 'CANCELLED') * 100.0 / nullif(count(f.as_of), 0) AS cart_abandonment_rate,
       count(f.as_of) AS orders
FROM arrival_days d LEFT JOIN fact_as_of f ON f.as_of = d.arrival_date
GROUP BY d.arrival_date
