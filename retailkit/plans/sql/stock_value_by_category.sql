-- stock value by category
SELECT category, count(DISTINCT product_id) AS products, CAST(sum(stock_quantity) AS BIGINT) AS units,
       CAST(sum(CAST(price AS DECIMAL(38,10)) * stock_quantity) AS DOUBLE) AS stock_value
FROM valid_products GROUP BY category
