-- revenue by age band
SELECT CASE WHEN c.age IS NULL THEN 'UNKNOWN' WHEN c.age BETWEEN 18 AND 24 THEN '18-24'
            WHEN c.age BETWEEN 25 AND 34 THEN '25-34' WHEN c.age BETWEEN 35 AND 44 THEN '35-44'
            WHEN c.age BETWEEN 45 AND 54 THEN '45-54' WHEN c.age BETWEEN 55 AND 64 THEN '55-64'
            WHEN c.age >= 65 THEN '65+' END AS age_band,
       count(DISTINCT f.customer_id) AS customers, count(*) AS orders,
       CAST(sum(CAST(f.order_amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM completed f JOIN dim_customers c ON f.customer_id = c.customer_id GROUP BY ALL
