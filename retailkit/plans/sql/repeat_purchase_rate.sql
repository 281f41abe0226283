-- repeat purchase rate
, b AS (
    SELECT customer_id, count(DISTINCT order_id) AS n FROM completed
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL GROUP BY customer_id
)
SELECT count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE n >= 2) * 100.0 / nullif(count(*), 0) AS repeat_rate
FROM b
