-- order timestamp parse audit
, present AS (
    SELECT * FROM order_parsed WHERE json_exists(e, '$.order_id')
)
SELECT 'order_timestamp' AS field, count(ts_text) AS present, count(order_timestamp) AS parsed,
       count(ts_text) - count(order_timestamp) AS failed FROM present
UNION ALL SELECT 'created_at', count(created_text), count(created_at), count(created_text) - count(created_at) FROM present
UNION ALL SELECT 'updated_at', count(updated_text), count(updated_at), count(updated_text) - count(updated_at) FROM present
UNION ALL SELECT 'delivery_date', count(delivery_text), count(delivery_date), count(delivery_text) - count(delivery_date) FROM present
