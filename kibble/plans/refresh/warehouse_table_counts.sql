-- Row counts of the seven warehouse tables and the quarantine built from sale_rows.
-- A dimension has one row per distinct tuple; customers and products count with their pet and supplier.
WITH cleansed AS (
SELECT trim(id, ' ') AS id,
       trim(customer_first_name, ' ') AS customer_first_name,
       trim(customer_last_name, ' ') AS customer_last_name,
       CASE WHEN regexp_matches(trim(customer_age, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(CASE WHEN regexp_replace(trim(customer_age, ' '), '[.][0-9]*$', '') IN ('', '+', '-') THEN '0' ELSE regexp_replace(trim(customer_age, ' '), '[.][0-9]*$', '') END AS INTEGER) END AS customer_age,
       trim(customer_email, ' ') AS customer_email,
       trim(customer_country, ' ') AS customer_country,
       NULLIF(trim(customer_postal_code, ' '), '') AS customer_postal_code,
       trim(customer_pet_type, ' ') AS customer_pet_type,
       trim(customer_pet_name, ' ') AS customer_pet_name,
       trim(customer_pet_breed, ' ') AS customer_pet_breed,
       trim(seller_first_name, ' ') AS seller_first_name,
       trim(seller_last_name, ' ') AS seller_last_name,
       trim(seller_email, ' ') AS seller_email,
       trim(seller_country, ' ') AS seller_country,
       NULLIF(trim(seller_postal_code, ' '), '') AS seller_postal_code,
       trim(product_name, ' ') AS product_name,
       trim(product_category, ' ') AS product_category,
       CASE WHEN regexp_matches(trim(product_price, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(product_price, ' ') AS DECIMAL(10,2)) END AS product_price,
       CASE WHEN regexp_matches(trim(product_quantity, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(CASE WHEN regexp_replace(trim(product_quantity, ' '), '[.][0-9]*$', '') IN ('', '+', '-') THEN '0' ELSE regexp_replace(trim(product_quantity, ' '), '[.][0-9]*$', '') END AS INTEGER) END AS product_quantity,
       CASE WHEN regexp_matches(trim(sale_date, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND NOT suffix(trim(sale_date, ' '), '/0000') THEN CAST(TRY_STRPTIME(trim(sale_date, ' '), '%m/%d/%Y') AS DATE) END AS sale_date,
       trim(sale_customer_id, ' ') AS sale_customer_id,
       trim(sale_seller_id, ' ') AS sale_seller_id,
       trim(sale_product_id, ' ') AS sale_product_id,
       CASE WHEN regexp_matches(trim(sale_quantity, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(CASE WHEN regexp_replace(trim(sale_quantity, ' '), '[.][0-9]*$', '') IN ('', '+', '-') THEN '0' ELSE regexp_replace(trim(sale_quantity, ' '), '[.][0-9]*$', '') END AS INTEGER) END AS sale_quantity,
       CASE WHEN regexp_matches(trim(sale_total_price, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(sale_total_price, ' ') AS DECIMAL(12,2)) END AS sale_total_price,
       trim(store_name, ' ') AS store_name,
       trim(store_location, ' ') AS store_location,
       trim(store_city, ' ') AS store_city,
       NULLIF(trim(store_state, ' '), '') AS store_state,
       trim(store_country, ' ') AS store_country,
       trim(store_phone, ' ') AS store_phone,
       trim(store_email, ' ') AS store_email,
       trim(pet_category, ' ') AS pet_category,
       CASE WHEN regexp_matches(trim(product_weight, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(product_weight, ' ') AS DECIMAL(10,1)) END AS product_weight,
       trim(product_color, ' ') AS product_color,
       trim(product_size, ' ') AS product_size,
       trim(product_brand, ' ') AS product_brand,
       trim(product_material, ' ') AS product_material,
       trim(product_description, ' ') AS product_description,
       CASE WHEN regexp_matches(trim(product_rating, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(product_rating, ' ') AS DECIMAL(2,1)) END AS product_rating,
       CASE WHEN regexp_matches(trim(product_reviews, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(CASE WHEN regexp_replace(trim(product_reviews, ' '), '[.][0-9]*$', '') IN ('', '+', '-') THEN '0' ELSE regexp_replace(trim(product_reviews, ' '), '[.][0-9]*$', '') END AS INTEGER) END AS product_reviews,
       CASE WHEN regexp_matches(trim(product_release_date, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND NOT suffix(trim(product_release_date, ' '), '/0000') THEN CAST(TRY_STRPTIME(trim(product_release_date, ' '), '%m/%d/%Y') AS DATE) END AS product_release_date,
       CASE WHEN regexp_matches(trim(product_expiry_date, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND NOT suffix(trim(product_expiry_date, ' '), '/0000') THEN CAST(TRY_STRPTIME(trim(product_expiry_date, ' '), '%m/%d/%Y') AS DATE) END AS product_expiry_date,
       trim(supplier_name, ' ') AS supplier_name,
       trim(supplier_contact, ' ') AS supplier_contact,
       trim(supplier_email, ' ') AS supplier_email,
       trim(supplier_phone, ' ') AS supplier_phone,
       trim(supplier_address, ' ') AS supplier_address,
       trim(supplier_city, ' ') AS supplier_city,
       trim(supplier_country, ' ') AS supplier_country
FROM sale_rows
),
valid AS (
  SELECT * FROM cleansed
  WHERE customer_first_name IS NOT NULL
  AND customer_last_name IS NOT NULL
  AND customer_age IS NOT NULL
  AND customer_email IS NOT NULL
  AND customer_country IS NOT NULL
  AND customer_pet_type IS NOT NULL
  AND customer_pet_name IS NOT NULL
  AND customer_pet_breed IS NOT NULL
  AND seller_first_name IS NOT NULL
  AND seller_last_name IS NOT NULL
  AND seller_email IS NOT NULL
  AND seller_country IS NOT NULL
  AND product_name IS NOT NULL
  AND product_category IS NOT NULL
  AND product_price IS NOT NULL
  AND product_quantity IS NOT NULL
  AND sale_date IS NOT NULL
  AND sale_quantity IS NOT NULL
  AND sale_total_price IS NOT NULL
  AND store_name IS NOT NULL
  AND store_location IS NOT NULL
  AND store_city IS NOT NULL
  AND store_country IS NOT NULL
  AND store_phone IS NOT NULL
  AND store_email IS NOT NULL
  AND pet_category IS NOT NULL
  AND product_weight IS NOT NULL
  AND product_color IS NOT NULL
  AND product_size IS NOT NULL
  AND product_brand IS NOT NULL
  AND product_material IS NOT NULL
  AND product_description IS NOT NULL
  AND product_rating IS NOT NULL
  AND product_reviews IS NOT NULL
  AND product_release_date IS NOT NULL
  AND product_expiry_date IS NOT NULL
  AND supplier_name IS NOT NULL
  AND supplier_contact IS NOT NULL
  AND supplier_email IS NOT NULL
  AND supplier_phone IS NOT NULL
  AND supplier_address IS NOT NULL
  AND supplier_city IS NOT NULL
  AND supplier_country IS NOT NULL
)
SELECT 'customer_pet' AS table_name, count(*) AS rows FROM (
    SELECT DISTINCT customer_pet_type, customer_pet_name, customer_pet_breed, pet_category FROM valid
)
UNION ALL
SELECT 'customer' AS table_name, count(*) AS rows FROM (
    SELECT DISTINCT customer_first_name, customer_last_name, customer_age, customer_email, customer_country,
        customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed, pet_category FROM valid
)
UNION ALL
SELECT 'seller' AS table_name, count(*) AS rows FROM (
    SELECT DISTINCT seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code FROM valid
)
UNION ALL
SELECT 'store' AS table_name, count(*) AS rows FROM (
    SELECT DISTINCT store_name, store_location, store_city, store_state, store_country, store_phone,
        store_email FROM valid
)
UNION ALL
SELECT 'supplier' AS table_name, count(*) AS rows FROM (
    SELECT DISTINCT supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address,
        supplier_city, supplier_country FROM valid
)
UNION ALL
SELECT 'product' AS table_name, count(*) AS rows FROM (
    SELECT DISTINCT product_name, product_category, product_price, product_quantity, product_weight,
        product_color, product_size, product_brand, product_material, product_description, product_rating,
        product_reviews, product_release_date, product_expiry_date, supplier_name, supplier_contact,
        supplier_email, supplier_phone, supplier_address, supplier_city, supplier_country FROM valid
)
UNION ALL
SELECT 'sales_fact', count(*) FROM valid
UNION ALL
SELECT 'quarantine', (SELECT count(*) FROM sale_rows) - (SELECT count(*) FROM valid)
