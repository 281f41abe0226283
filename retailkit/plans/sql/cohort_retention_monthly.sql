-- cohort retention monthly
, a AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', date_id) AS DATE) AS ms FROM completed WHERE customer_id IS NOT NULL
), f AS (
    SELECT customer_id, min(ms) AS cohort FROM a GROUP BY customer_id
), sizes AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT f.cohort AS cohort_month, CAST(datediff('month', f.cohort, a.ms) AS INTEGER) AS months_after,
       count(*) AS active, any_value(sizes.cohort_size) AS cohort_size
FROM a JOIN f USING (customer_id) JOIN sizes ON sizes.cohort = f.cohort
GROUP BY f.cohort, a.ms
