-- out of stock with demand
SELECT product_id, count(*) AS pending_orders, CAST(sum(CAST(order_amount AS DECIMAL(38,10))) AS DOUBLE) AS pending_amount
FROM fact_orders
WHERE status = 'PENDING' AND product_id IN (SELECT product_id FROM valid_products
                                             WHERE availability_status = 'Out of Stock' OR stock_quantity = 0)
GROUP BY product_id
