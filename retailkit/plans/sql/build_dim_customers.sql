-- build dim customers
SELECT * FROM dim_customers
