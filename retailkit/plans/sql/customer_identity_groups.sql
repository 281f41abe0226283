, contacts AS (
    SELECT DISTINCT customer_id, contact FROM (
        SELECT customer_id, lower(trim(email, ' ')) AS contact FROM raw_customers
        UNION ALL
        SELECT customer_id, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM raw_customers
        WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10)
    WHERE customer_id IS NOT NULL AND contact NOT IN ('', 'unknown@mail.com', '0000000000')
), links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM contacts a JOIN contacts b USING (contact) WHERE a.customer_id <> b.customer_id
), reached AS (
    WITH RECURSIVE walk AS (
        SELECT DISTINCT customer_id AS start, customer_id AS node FROM raw_customers WHERE customer_id IS NOT NULL
        UNION SELECT start, b FROM walk JOIN links ON a = node)
    SELECT * FROM walk
)
SELECT start AS customer_id, min(node) AS person_id, count(*) AS group_size FROM reached GROUP BY start
