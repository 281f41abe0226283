-- top products per category
, r AS (
    SELECT p.category, p.product_name, CAST(sum(CAST(f.order_amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue
    FROM completed f JOIN dim_products p ON f.product_id = p.product_id GROUP BY ALL
)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS FIRST) AS INTEGER) AS rank,
       product_name, revenue
FROM r QUALIFY rank <= 3
