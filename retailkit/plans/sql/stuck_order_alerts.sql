, known AS (
    SELECT order_id, min(received_at) FILTER (status = 'PENDING') AS pending_since, min(received_at) FILTER (status <> 'PENDING') AS resolved_at
    FROM valid_orders WHERE order_id IS NOT NULL AND status <> 'UNKNOWN' GROUP BY order_id
)
SELECT order_id, pending_since, pending_since + INTERVAL 168 HOUR AS alert_due, resolved_at
FROM known
WHERE (resolved_at IS NULL OR resolved_at > pending_since + INTERVAL 168 HOUR)
  AND pending_since + INTERVAL 168 HOUR < (SELECT max(received_at) FROM raw_orders)
