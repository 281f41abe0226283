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
), own AS (
    SELECT DISTINCT customer_id, product_id FROM valid_orders WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), links AS (
    SELECT product_a AS own, product_b AS product_id, baskets FROM pairs
    UNION ALL SELECT product_b, product_a, baskets FROM pairs
), scored AS (
    SELECT o.customer_id, l.product_id, CAST(sum(l.baskets) AS BIGINT) AS score
    FROM own o JOIN links l ON l.own = o.product_id ANTI JOIN own mine ON mine.customer_id = o.customer_id AND mine.product_id = l.product_id
    GROUP BY ALL
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS rank, product_id, score FROM scored
WINDOW w AS (PARTITION BY customer_id ORDER BY score DESC, product_id) QUALIFY row_number() OVER w <= 5
