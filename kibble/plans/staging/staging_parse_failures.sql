-- Per typed column: raw values present, and present values that do not parse.
SELECT 'customer_age' AS column_name, count(customer_age) AS present, count(customer_age) - count((CASE WHEN regexp_matches(trim(customer_age, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(CASE WHEN regexp_replace(trim(customer_age, ' '), '[.][0-9]*$', '') IN ('', '+', '-') THEN '0' ELSE regexp_replace(trim(customer_age, ' '), '[.][0-9]*$', '') END AS INTEGER) END)) AS failures FROM sale_rows
UNION ALL
SELECT 'product_quantity' AS column_name, count(product_quantity) AS present, count(product_quantity) - count((CASE WHEN regexp_matches(trim(product_quantity, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(CASE WHEN regexp_replace(trim(product_quantity, ' '), '[.][0-9]*$', '') IN ('', '+', '-') THEN '0' ELSE regexp_replace(trim(product_quantity, ' '), '[.][0-9]*$', '') END AS INTEGER) END)) AS failures FROM sale_rows
UNION ALL
SELECT 'product_reviews' AS column_name, count(product_reviews) AS present, count(product_reviews) - count((CASE WHEN regexp_matches(trim(product_reviews, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(CASE WHEN regexp_replace(trim(product_reviews, ' '), '[.][0-9]*$', '') IN ('', '+', '-') THEN '0' ELSE regexp_replace(trim(product_reviews, ' '), '[.][0-9]*$', '') END AS INTEGER) END)) AS failures FROM sale_rows
UNION ALL
SELECT 'sale_quantity' AS column_name, count(sale_quantity) AS present, count(sale_quantity) - count((CASE WHEN regexp_matches(trim(sale_quantity, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(CASE WHEN regexp_replace(trim(sale_quantity, ' '), '[.][0-9]*$', '') IN ('', '+', '-') THEN '0' ELSE regexp_replace(trim(sale_quantity, ' '), '[.][0-9]*$', '') END AS INTEGER) END)) AS failures FROM sale_rows
UNION ALL
SELECT 'product_price' AS column_name, count(product_price) AS present, count(product_price) - count((CASE WHEN regexp_matches(trim(product_price, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(product_price, ' ') AS DECIMAL(10,2)) END)) AS failures FROM sale_rows
UNION ALL
SELECT 'product_weight' AS column_name, count(product_weight) AS present, count(product_weight) - count((CASE WHEN regexp_matches(trim(product_weight, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(product_weight, ' ') AS DECIMAL(10,1)) END)) AS failures FROM sale_rows
UNION ALL
SELECT 'product_rating' AS column_name, count(product_rating) AS present, count(product_rating) - count((CASE WHEN regexp_matches(trim(product_rating, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(product_rating, ' ') AS DECIMAL(2,1)) END)) AS failures FROM sale_rows
UNION ALL
SELECT 'sale_total_price' AS column_name, count(sale_total_price) AS present, count(sale_total_price) - count((CASE WHEN regexp_matches(trim(sale_total_price, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(sale_total_price, ' ') AS DECIMAL(12,2)) END)) AS failures FROM sale_rows
UNION ALL
SELECT 'sale_date' AS column_name, count(sale_date) AS present, count(sale_date) - count((CASE WHEN regexp_matches(trim(sale_date, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND NOT suffix(trim(sale_date, ' '), '/0000') THEN CAST(TRY_STRPTIME(trim(sale_date, ' '), '%m/%d/%Y') AS DATE) END)) AS failures FROM sale_rows
UNION ALL
SELECT 'product_release_date' AS column_name, count(product_release_date) AS present, count(product_release_date) - count((CASE WHEN regexp_matches(trim(product_release_date, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND NOT suffix(trim(product_release_date, ' '), '/0000') THEN CAST(TRY_STRPTIME(trim(product_release_date, ' '), '%m/%d/%Y') AS DATE) END)) AS failures FROM sale_rows
UNION ALL
SELECT 'product_expiry_date' AS column_name, count(product_expiry_date) AS present, count(product_expiry_date) - count((CASE WHEN regexp_matches(trim(product_expiry_date, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND NOT suffix(trim(product_expiry_date, ' '), '/0000') THEN CAST(TRY_STRPTIME(trim(product_expiry_date, ' '), '%m/%d/%Y') AS DATE) END)) AS failures FROM sale_rows
