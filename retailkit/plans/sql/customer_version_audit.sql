-- customer version audit
SELECT customer_id, count(*) AS records, count(DISTINCT file_name) AS files,
       coalesce(bool_or(EXISTS (SELECT 1 FROM raw_customers r2 WHERE r2.customer_id = r1.customer_id
                                AND r2.received_at < r1.received_at AND r1.created_at < r2.created_at)), false) AS late_stamp
FROM raw_customers r1 WHERE customer_id IS NOT NULL GROUP BY customer_id
