-- pending customer changes
SELECT file_name, received_at, customer_id, name, email, phone, gender, date_of_birth, age, country, created_at
FROM raw_customers WHERE received_at > TIMESTAMPTZ '2025-01-01 00:00:00+00'
