-- unsold products
SELECT product_id, count(*) AS rows FROM valid_products
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM fact_orders WHERE product_id IS NOT NULL)
GROUP BY product_id
