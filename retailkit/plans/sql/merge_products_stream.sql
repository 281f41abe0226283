-- merge products stream
, initial AS (
    SELECT DISTINCT product_id, product_name, category, price, currency, stock_quantity, availability_status
    FROM products_clean WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
), changes AS (
    SELECT DISTINCT * FROM products_clean WHERE received_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
), per_file AS (
    SELECT * FROM changes WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, received_at, file_name
        ORDER BY product_name ASC NULLS FIRST, category ASC NULLS FIRST, price ASC NULLS FIRST,
                 currency ASC NULLS FIRST, stock_quantity ASC NULLS FIRST, availability_status ASC NULLS FIRST) = 1
), first_file AS (
    SELECT * FROM per_file QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at, file_name) = 1
), last_file AS (
    SELECT * FROM per_file QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC, file_name DESC) = 1
), final AS (
    SELECT f.product_id, l.product_name, l.category, l.price, f.currency, l.stock_quantity, l.availability_status
    FROM first_file f JOIN last_file l USING (product_id)
)
SELECT t.product_id,
       CASE WHEN u.product_id IS NOT NULL THEN u.product_name ELSE t.product_name END AS product_name,
       CASE WHEN u.product_id IS NOT NULL THEN u.category ELSE t.category END AS category,
       CASE WHEN u.product_id IS NOT NULL THEN u.price ELSE t.price END AS price,
       t.currency,
       CASE WHEN u.product_id IS NOT NULL THEN u.stock_quantity ELSE t.stock_quantity END AS stock_quantity,
       CASE WHEN u.product_id IS NOT NULL THEN u.availability_status ELSE t.availability_status END AS availability_status
FROM initial t LEFT JOIN final u ON t.product_id = u.product_id
UNION ALL
SELECT * FROM final WHERE product_id NOT IN (SELECT product_id FROM initial WHERE product_id IS NOT NULL)
UNION ALL
SELECT product_id, product_name, category, price, currency, stock_quantity, availability_status
FROM changes WHERE product_id IS NULL
