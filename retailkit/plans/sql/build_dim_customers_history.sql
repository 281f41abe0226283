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
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, name, email, gender, age, country, created_at AS valid_from,
       lead(created_at) OVER w AS valid_to, lead(created_at) OVER w IS NULL AS is_current
FROM customer_changes WINDOW w AS (PARTITION BY customer_id ORDER BY created_at)
