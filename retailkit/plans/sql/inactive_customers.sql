-- inactive customers
SELECT customer_id, name, country, created_at FROM dim_customers
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM completed WHERE customer_id IS NOT NULL)
