-- orders missing required keys
SELECT file_name,
       count(*) FILTER (WHERE NOT json_exists(e, '$.order_id')) AS missing_order_id,
       count(*) FILTER (WHERE NOT json_exists(e, '$.product_id')) AS missing_product_id,
       count(*) AS total_elements
FROM elements GROUP BY file_name
HAVING count(*) FILTER (WHERE NOT json_exists(e, '$.order_id') OR NOT json_exists(e, '$.product_id')) > 0
