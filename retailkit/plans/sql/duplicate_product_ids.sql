-- duplicate product ids
SELECT product_id, count(*) AS rows, min(price) AS min_price, max(price) AS max_price
FROM valid_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
