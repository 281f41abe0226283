-- The raw, validated and star layers rebuilt in DuckDB from the landing views customer_csv,
-- product_csv and order_docs. Each job's .sql file adds its final SELECT to these CTEs.
WITH
cust_tokens AS (
    SELECT file_name, received_at, line,
           regexp_extract_all(line, '"((?:[^"]|"")*)"', 1) AS quoted,
           string_split(regexp_replace(line, '"(?:[^"]|"")*"', chr(1), 'g'), ',') AS tokens
    FROM customer_csv
    WHERE line <> 'customer_id,name,email,phone,gender,date_of_birth,age,country,created_at' AND line <> ''
),
cust_fields AS (
    SELECT file_name, received_at, line, len(tokens) AS n,
           list_transform(tokens, lambda x, i: CASE
               WHEN x = chr(1) THEN replace(quoted[len(list_filter(tokens[1:i], lambda y: y = chr(1)))], '""', '"')
               WHEN x = '' THEN NULL ELSE x END) AS f
    FROM cust_tokens
),
cust_typed AS (
    SELECT file_name, received_at, line, n,
           f[1] AS customer_id, f[2] AS name, f[3] AS email, f[4] AS phone, f[5] AS gender,
           f[6] AS dob_text, f[7] AS age_text, f[8] AS country, f[9] AS created_text,
           CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS age,
           CAST(CASE WHEN regexp_full_match(f[6], '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(?:Z|[+-]\d{2}(?::?\d{2})?)?')
                THEN TRY_CAST(regexp_extract(f[6], '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                     coalesce(nullif(regexp_extract(f[6], '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)', 1), ''), '00:00') AS TIMESTAMP) END AS DATE) AS date_of_birth,
           CASE WHEN regexp_full_match(f[9], '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(?:Z|[+-]\d{2}(?::?\d{2})?)?')
                THEN TRY_CAST(regexp_extract(f[9], '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                     coalesce(nullif(regexp_extract(f[9], '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)', 1), ''), '00:00') AS TIMESTAMP) END AS created_at
    FROM cust_fields
),
cust_checked AS (
    SELECT *, (n <> 9 OR (age_text IS NOT NULL AND age IS NULL)
               OR (dob_text IS NOT NULL AND date_of_birth IS NULL)
               OR (created_text IS NOT NULL AND created_at IS NULL)) AS bad
    FROM cust_typed
),
raw_customers AS (
    SELECT file_name, received_at, customer_id, name, email, phone, gender, date_of_birth, age,
           country, created_at, line
    FROM cust_checked
    WHERE file_name NOT IN (SELECT file_name FROM cust_checked WHERE bad)
),
prod_tokens AS (
    SELECT file_name, received_at, line,
           regexp_extract_all(line, '"((?:[^"]|"")*)"', 1) AS quoted,
           string_split(regexp_replace(line, '"(?:[^"]|"")*"', chr(1), 'g'), ',') AS tokens
    FROM product_csv
    WHERE line <> 'product_id,product_name,category,price,currency,stock_quantity,availability_status' AND line <> ''
),
prod_fields AS (
    SELECT file_name, received_at, line, len(tokens) AS n,
           list_transform(tokens, lambda x, i: CASE
               WHEN x = chr(1) THEN replace(quoted[len(list_filter(tokens[1:i], lambda y: y = chr(1)))], '""', '"')
               WHEN x = '' THEN NULL ELSE x END) AS f
    FROM prod_tokens
),
prod_typed AS (
    SELECT file_name, received_at, line, n,
           f[1] AS product_id, f[2] AS product_name, f[3] AS category, f[4] AS price_text,
           f[5] AS currency, f[6] AS stock_text, f[7] AS availability_status,
           CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[4] AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS stock_quantity
    FROM prod_fields
),
prod_checked AS (
    SELECT *, (n <> 7 OR (price_text IS NOT NULL AND price IS NULL)
               OR (stock_text IS NOT NULL AND stock_quantity IS NULL)) AS bad
    FROM prod_typed
),
raw_products AS (
    SELECT file_name, received_at, product_id, product_name, category, price, currency,
           stock_quantity, availability_status
    FROM prod_checked
    WHERE file_name NOT IN (SELECT file_name FROM prod_checked WHERE bad)
),
docs AS (
    SELECT file_name, received_at, body, json_valid(body) AS ok FROM order_docs
),
raw_orders AS (
    SELECT file_name, received_at, body FROM docs
    WHERE file_name NOT IN (SELECT file_name FROM docs WHERE NOT ok)
),
elements AS (
    SELECT file_name, received_at,
           unnest(from_json(body, '["json"]')) AS e,
           generate_subscripts(from_json(body, '["json"]'), 1) - 1 AS position
    FROM raw_orders
    WHERE json_type(body) = 'ARRAY'
),
order_text AS (
    SELECT file_name, received_at, position, e,
           e ->> '$.order_id' AS order_id_text,
           e ->> '$.customer_id' AS customer_text,
           e ->> '$.product_id' AS product_id,
           TRY_CAST(e ->> '$.order_amount' AS DOUBLE) AS amount,
           e ->> '$.currency' AS currency,
           e ->> '$.payment_method' AS payment_text,
           e ->> '$.shipping_address.city' AS city_text,
           e ->> '$.order_timestamp' AS ts_text,
           e ->> '$.delivery_date' AS delivery_text,
           e ->> '$.created_at' AS created_text,
           e ->> '$.updated_at' AS updated_text,
           e ->> '$.status' AS status_text
    FROM elements
),
order_parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(?:Z|[+-]\d{2}(?::?\d{2})?)?')
                THEN TRY_CAST(regexp_extract(ts_text, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                     coalesce(nullif(regexp_extract(ts_text, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)', 1), ''), '00:00') AS TIMESTAMP) END AS order_timestamp,
           CAST(CASE WHEN regexp_full_match(delivery_text, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(?:Z|[+-]\d{2}(?::?\d{2})?)?')
                THEN TRY_CAST(regexp_extract(delivery_text, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                     coalesce(nullif(regexp_extract(delivery_text, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)', 1), ''), '00:00') AS TIMESTAMP) END AS DATE) AS delivery_date,
           CASE WHEN regexp_full_match(created_text, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(?:Z|[+-]\d{2}(?::?\d{2})?)?')
                THEN TRY_CAST(regexp_extract(created_text, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                     coalesce(nullif(regexp_extract(created_text, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)', 1), ''), '00:00') AS TIMESTAMP) END AS created_at,
           CASE WHEN regexp_full_match(updated_text, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(?:Z|[+-]\d{2}(?::?\d{2})?)?')
                THEN TRY_CAST(regexp_extract(updated_text, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                     coalesce(nullif(regexp_extract(updated_text, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)', 1), ''), '00:00') AS TIMESTAMP) END AS updated_at
    FROM order_text
),
valid_orders AS (
    SELECT order_id_text AS order_id,
           CASE WHEN customer_text = 'INVALID' THEN NULL ELSE customer_text END AS customer_id,
           product_id,
           CASE WHEN amount IS NULL OR amount < 0 THEN 0.0 ELSE amount END AS order_amount,
           currency,
           coalesce(upper(trim(payment_text, ' ')), 'UNKNOWN') AS payment_method,
           coalesce(city_text, 'UNKNOWN') AS city,
           order_timestamp, delivery_date, created_at, updated_at,
           coalesce(upper(trim(status_text, ' ')), 'UNKNOWN') AS status,
           file_name, received_at, position
    FROM order_parsed
    WHERE json_exists(e, '$.order_id')
),
valid_customers AS (
    SELECT customer_id, trim(name, ' ') AS name,
           coalesce(nullif(lower(trim(email, ' ')), ''), 'unknown@mail.com') AS email,
           coalesce(nullif(trim(phone, ' '), ''), '0000000000') AS phone,
           coalesce(nullif(upper(trim(gender, ' ')), ''), 'UNKNOWN') AS gender,
           date_of_birth,
           CASE WHEN age BETWEEN 18 AND 100 THEN age END AS age,
           coalesce(nullif(upper(trim(country, ' ')), ''), 'UNKNOWN') AS country,
           created_at
    FROM raw_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY created_at DESC NULLS FIRST, received_at DESC,
                                        file_name DESC, line ASC) = 1
),
products_clean AS (
    SELECT product_id,
           array_to_string(list_transform(string_split(lower(trim(product_name, ' ')), ''), lambda c, i: CASE
               WHEN i = 1 THEN upper(c)
               WHEN regexp_full_match(string_split(lower(trim(product_name, ' ')), '')[i - 1], '[\s\p{Z}\p{P}]')
                    AND string_split(lower(trim(product_name, ' ')), '')[i - 1] NOT IN ('''', '’') THEN upper(c)
               ELSE c END), '') AS product_name,
           coalesce(category, 'UNKNOWN') AS category,
           CASE WHEN price IS NULL OR price < 0 THEN 0.0 ELSE price END AS price,
           currency,
           CASE WHEN stock_quantity IS NULL OR stock_quantity < 0 THEN 0 ELSE stock_quantity END AS stock_quantity,
           coalesce(availability_status, 'UNKNOWN') AS availability_status,
           received_at, file_name
    FROM raw_products
),
valid_products AS (
    SELECT DISTINCT product_id, product_name, category, price, currency, stock_quantity, availability_status
    FROM products_clean
),
fact_orders AS (
    SELECT order_id, customer_id, product_id, CAST(order_timestamp AS DATE) AS date_id,
           order_amount, currency, payment_method, status, order_timestamp, delivery_date
    FROM valid_orders
    WHERE order_timestamp IS NOT NULL
),
dim_customers AS (
    SELECT customer_id, name, email, gender, age, country, created_at FROM valid_customers
),
dim_products AS (
    SELECT product_id, product_name, category, price, currency, stock_quantity, availability_status
    FROM valid_products
),
completed AS (
    SELECT * FROM fact_orders WHERE status = 'COMPLETED'
),
orders_changes AS (
    SELECT order_id_text AS order_id,
           CASE WHEN customer_text = 'INVALID' THEN NULL ELSE customer_text END AS customer_id,
           product_id,
           CASE WHEN currency = 'USD' THEN amount * 83
                WHEN amount < 0 OR NOT json_exists(e, '$.order_amount') THEN 0.0
                ELSE amount END AS order_amount,
           'INR' AS currency,
           coalesce(upper(trim(payment_text, ' ')), 'UNKNOWN') AS payment_method,
           order_timestamp, delivery_date, created_at, updated_at,
           coalesce(upper(trim(status_text, ' ')), 'UNKNOWN') AS status,
           file_name, received_at, position
    FROM order_parsed
    WHERE json_exists(e, '$.order_id') AND json_exists(e, '$.product_id')
),
orders_per_file AS (
    SELECT * FROM orders_changes WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, received_at, file_name
                               ORDER BY updated_at DESC NULLS FIRST, status ASC NULLS FIRST,
                                        order_amount DESC NULLS FIRST, position DESC) = 1
),
orders_first AS (
    SELECT * FROM orders_per_file
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, file_name) = 1
),
orders_last AS (
    SELECT * FROM orders_per_file
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, file_name DESC) = 1
),
orders_clean AS (
    SELECT f.order_id, f.customer_id, f.product_id, l.order_amount, l.currency, f.payment_method,
           f.order_timestamp, f.delivery_date, f.created_at, l.updated_at, l.status
    FROM orders_first f JOIN orders_last l USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, product_id, order_amount, currency, payment_method,
           order_timestamp, delivery_date, created_at, updated_at, status
    FROM orders_changes WHERE order_id IS NULL
),
live_fact AS (
    SELECT order_id, customer_id, product_id, CAST(order_timestamp AS DATE) AS date_id,
           order_amount, currency, payment_method, status, order_timestamp, delivery_date
    FROM orders_clean WHERE order_timestamp IS NOT NULL
),
