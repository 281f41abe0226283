-- landing file summary
, f AS (
    SELECT 'customers' AS entity, file_name, min(received_at) AS received_at, count(*) AS records, count(*) FILTER (WHERE bad) AS bad
    FROM cust_checked GROUP BY file_name
    UNION ALL
    SELECT 'products', file_name, min(received_at), count(*), count(*) FILTER (WHERE bad) FROM prod_checked GROUP BY file_name
    UNION ALL
    SELECT 'orders', file_name, min(received_at), count(*), count(*) FILTER (WHERE NOT ok) FROM docs GROUP BY file_name
)
SELECT entity, count(*) AS files, count(*) FILTER (WHERE bad = 0) AS accepted_files,
       count(*) FILTER (WHERE bad > 0) AS rejected_files,
       coalesce(sum(records) FILTER (WHERE bad = 0), 0) AS records_loaded,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM f GROUP BY entity
