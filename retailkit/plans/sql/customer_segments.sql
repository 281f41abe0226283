, buyers AS (
    SELECT customer_id, max(date_id) AS last_order, count(DISTINCT order_id) AS orders, CAST(sum(CAST(order_amount AS DECIMAL(38, 10))) AS DOUBLE) AS spend
    FROM completed WHERE customer_id IS NOT NULL GROUP BY customer_id
), scored AS (
    SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // (SELECT count(*) FROM buyers) AS INTEGER) AS recency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // (SELECT count(*) FROM buyers) AS INTEGER) AS frequency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // (SELECT count(*) FROM buyers) AS INTEGER) AS spend_score
    FROM buyers
)
SELECT *, concat(recency_score, frequency_score, spend_score) AS segment FROM scored
