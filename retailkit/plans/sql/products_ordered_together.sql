, baskets AS (
    SELECT body, list_distinct(list_filter(list_transform(from_json(body, '["json"]'),
               lambda e: CASE WHEN json_exists(e, '$.order_id') THEN e ->> '$.product_id' END), lambda p: p IS NOT NULL)) AS products
    FROM (SELECT DISTINCT body FROM raw_orders WHERE json_type(body) = 'ARRAY')
), basket_products AS (
    SELECT body, unnest(products) AS product FROM baskets WHERE len(products) > 1
), singles AS (
    SELECT product, count(*) AS n FROM basket_products GROUP BY product
), pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets
    FROM basket_products a JOIN basket_products b ON a.body = b.body AND a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       baskets * CAST((SELECT count(DISTINCT body) FROM basket_products) AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN singles a ON a.product = product_a JOIN singles b ON b.product = product_b
