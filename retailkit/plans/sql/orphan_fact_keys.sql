-- orphan fact keys
SELECT order_id, customer_id, product_id,
       customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL) AS missing_customer,
       product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL) AS missing_product
FROM fact_orders
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
   OR product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)
