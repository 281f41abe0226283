-- build valid products
SELECT * FROM valid_products
