-- load customer files
SELECT file_name, received_at, customer_id, name, email, phone, gender, date_of_birth, age, country, created_at
FROM raw_customers
