-- validation quality report
, c AS (SELECT * FROM raw_customers), p AS (SELECT * FROM raw_products),
o AS (SELECT * FROM order_parsed WHERE json_exists(e, '$.order_id'))
SELECT 'customers' AS table_name, 'email_default' AS rule, count(*) FILTER (WHERE coalesce(lower(trim(email, ' ')), '') = '') AS affected, count(*) AS total FROM c
UNION ALL SELECT 'customers', 'phone_default', count(*) FILTER (WHERE coalesce(trim(phone, ' '), '') = ''), count(*) FROM c
UNION ALL SELECT 'customers', 'gender_default', count(*) FILTER (WHERE coalesce(upper(trim(gender, ' ')), '') = ''), count(*) FROM c
UNION ALL SELECT 'customers', 'country_default', count(*) FILTER (WHERE coalesce(upper(trim(country, ' ')), '') = ''), count(*) FROM c
UNION ALL SELECT 'customers', 'age_out_of_range', count(*) FILTER (WHERE age < 18 OR age > 100), count(*) FROM c
UNION ALL SELECT 'products', 'price_clamped', count(*) FILTER (WHERE price IS NULL OR price < 0), count(*) FROM p
UNION ALL SELECT 'products', 'stock_clamped', count(*) FILTER (WHERE stock_quantity IS NULL OR stock_quantity < 0), count(*) FROM p
UNION ALL SELECT 'products', 'category_default', count(*) FILTER (WHERE category IS NULL), count(*) FROM p
UNION ALL SELECT 'products', 'availability_default', count(*) FILTER (WHERE availability_status IS NULL), count(*) FROM p
UNION ALL SELECT 'orders', 'customer_invalid', count(*) FILTER (WHERE customer_text = 'INVALID'), count(*) FROM o
UNION ALL SELECT 'orders', 'amount_clamped', count(*) FILTER (WHERE amount IS NULL OR amount < 0), count(*) FROM o
UNION ALL SELECT 'orders', 'payment_default', count(*) FILTER (WHERE payment_text IS NULL), count(*) FROM o
UNION ALL SELECT 'orders', 'status_default', count(*) FILTER (WHERE status_text IS NULL), count(*) FROM o
UNION ALL SELECT 'orders', 'city_default', count(*) FILTER (WHERE city_text IS NULL), count(*) FROM o
UNION ALL SELECT 'orders', 'timestamp_unparsed', count(*) FILTER (WHERE ts_text IS NOT NULL AND order_timestamp IS NULL), count(*) FROM o
