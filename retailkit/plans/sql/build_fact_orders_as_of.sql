, customer_moments AS (
    SELECT customer_id, trim(name, ' ') AS name, coalesce(nullif(lower(trim(email, ' ')), ''), 'unknown@mail.com') AS email,
           coalesce(nullif(upper(trim(gender, ' ')), ''), 'UNKNOWN') AS gender, CASE WHEN age BETWEEN 18 AND 100 THEN age END AS age,
           coalesce(nullif(upper(trim(country, ' ')), ''), 'UNKNOWN') AS country, created_at
    FROM raw_customers WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, created_at ORDER BY received_at DESC, file_name DESC, line) = 1
), customer_changes AS (
    SELECT * FROM customer_moments
    WINDOW w AS (PARTITION BY customer_id ORDER BY created_at)
    QUALIFY row_number() OVER w = 1 OR row(name, email, gender, age, country) IS DISTINCT FROM lag(row(name, email, gender, age, country)) OVER w
), product_moments AS (
    SELECT * FROM products_clean WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, received_at ORDER BY file_name DESC, price DESC, category) = 1
), as_of_customer AS (
    SELECT f.*, c.country, c.age FROM fact_orders f
    ASOF LEFT JOIN customer_changes c ON f.customer_id = c.customer_id AND f.order_timestamp >= c.created_at
)
SELECT o.order_id, o.customer_id, o.product_id, o.order_timestamp, o.order_amount, o.status, o.country, o.age, p.category, p.price AS list_price
FROM as_of_customer o
ASOF LEFT JOIN product_moments p ON o.product_id = p.product_id AND o.order_timestamp >= CAST(p.received_at AT TIME ZONE 'UTC' AS TIMESTAMP)
