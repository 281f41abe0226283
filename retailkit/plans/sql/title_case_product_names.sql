-- title case product names
SELECT DISTINCT product_name AS product_name_raw,
       array_to_string(list_transform(string_split(lower(trim(product_name, ' ')), ''), lambda c, i: CASE
           WHEN i = 1 THEN upper(c)
           WHEN regexp_full_match(string_split(lower(trim(product_name, ' ')), '')[i - 1], '[\s\p{Z}\p{P}]')
                AND string_split(lower(trim(product_name, ' ')), '')[i - 1] NOT IN ('''', '’') THEN upper(c)
           ELSE c END), '') AS product_name_title
FROM raw_products WHERE product_name IS NOT NULL
