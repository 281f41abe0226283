-- out of order updates
, v AS (
    SELECT DISTINCT order_id, updated_at, received_at FROM valid_orders
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT a.order_id, a.updated_at, a.received_at, max(b.updated_at) AS newer_updated_at
FROM v a JOIN v b ON a.order_id = b.order_id AND b.received_at < a.received_at AND b.updated_at > a.updated_at
GROUP BY ALL
