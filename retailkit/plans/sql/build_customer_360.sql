-- over customer_identity_groups
, details AS (
    SELECT person_id, created_at, received_at, file_name, line, nullif(trim(name, ' '), '') AS name,
           nullif(nullif(lower(trim(email, ' ')), ''), 'unknown@mail.com') AS email, nullif(nullif(trim(phone, ' '), ''), '0000000000') AS phone,
           nullif(nullif(upper(trim(gender, ' ')), ''), 'UNKNOWN') AS gender, CASE WHEN age BETWEEN 18 AND 100 THEN age END AS age,
           nullif(nullif(upper(trim(country, ' ')), ''), 'UNKNOWN') AS country
    FROM raw_customers JOIN customer_identity_groups USING (customer_id)
), newest AS (
    SELECT person_id, first(name ORDER BY place) FILTER (name IS NOT NULL) AS name, first(email ORDER BY place) FILTER (email IS NOT NULL) AS email,
           first(phone ORDER BY place) FILTER (phone IS NOT NULL) AS phone, first(gender ORDER BY place) FILTER (gender IS NOT NULL) AS gender,
           first(age ORDER BY place) FILTER (age IS NOT NULL) AS age, first(country ORDER BY place) FILTER (country IS NOT NULL) AS country
    FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY created_at DESC NULLS FIRST, received_at DESC, file_name DESC, line) AS place FROM details)
    GROUP BY person_id
), ids AS (
    SELECT person_id, count(*) AS customer_ids FROM customer_identity_groups GROUP BY person_id
), ordered AS (
    SELECT person_id, count(DISTINCT order_id) AS orders, sum(order_amount) FILTER (status = 'COMPLETED') AS spend,
           min(order_timestamp) AS first_order, max(order_timestamp) AS last_order
    FROM fact_orders JOIN customer_identity_groups USING (customer_id) GROUP BY person_id
)
SELECT person_id, customer_ids, name, email, phone, gender, age, country, coalesce(orders, 0) AS orders, coalesce(spend, 0.0) AS spend, first_order, last_order
FROM ids JOIN newest USING (person_id) LEFT JOIN ordered USING (person_id)
