-- load product files
SELECT * FROM raw_products
