-- pending product changes
SELECT * FROM raw_products WHERE received_at > TIMESTAMPTZ '2025-01-01 00:00:00+00'
