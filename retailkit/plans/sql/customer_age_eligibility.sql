-- customer age eligibility
SELECT file_name, customer_id, age,
       CASE WHEN age IS NULL THEN NULL WHEN age < 18 OR age > 100 THEN 'not elgible' ELSE CAST(age AS VARCHAR) END AS age_label
FROM raw_customers
