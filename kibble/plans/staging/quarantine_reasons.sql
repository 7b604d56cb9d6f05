-- Rejected raw rows per combination of failing columns, with their share of all rejected rows.
WITH q AS (
WITH r AS (SELECT *, row_number() OVER () AS row_number FROM sale_rows),
c AS (
SELECT row_number,
       trim(customer_first_name, ' ') AS customer_first_name,
       trim(customer_last_name, ' ') AS customer_last_name,
       CASE WHEN regexp_matches(trim(customer_age, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(CASE WHEN regexp_replace(trim(customer_age, ' '), '[.][0-9]*$', '') IN ('', '+', '-') THEN '0' ELSE regexp_replace(trim(customer_age, ' '), '[.][0-9]*$', '') END AS INTEGER) END AS customer_age,
       trim(customer_email, ' ') AS customer_email,
       trim(customer_country, ' ') AS customer_country,
       trim(customer_pet_type, ' ') AS customer_pet_type,
       trim(customer_pet_name, ' ') AS customer_pet_name,
       trim(customer_pet_breed, ' ') AS customer_pet_breed,
       trim(seller_first_name, ' ') AS seller_first_name,
       trim(seller_last_name, ' ') AS seller_last_name,
       trim(seller_email, ' ') AS seller_email,
       trim(seller_country, ' ') AS seller_country,
       trim(product_name, ' ') AS product_name,
       trim(product_category, ' ') AS product_category,
       CASE WHEN regexp_matches(trim(product_price, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(product_price, ' ') AS DECIMAL(10,2)) END AS product_price,
       CASE WHEN regexp_matches(trim(product_quantity, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(CASE WHEN regexp_replace(trim(product_quantity, ' '), '[.][0-9]*$', '') IN ('', '+', '-') THEN '0' ELSE regexp_replace(trim(product_quantity, ' '), '[.][0-9]*$', '') END AS INTEGER) END AS product_quantity,
       CASE WHEN regexp_matches(trim(sale_date, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND NOT suffix(trim(sale_date, ' '), '/0000') THEN CAST(TRY_STRPTIME(trim(sale_date, ' '), '%m/%d/%Y') AS DATE) END AS sale_date,
       CASE WHEN regexp_matches(trim(sale_quantity, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(CASE WHEN regexp_replace(trim(sale_quantity, ' '), '[.][0-9]*$', '') IN ('', '+', '-') THEN '0' ELSE regexp_replace(trim(sale_quantity, ' '), '[.][0-9]*$', '') END AS INTEGER) END AS sale_quantity,
       CASE WHEN regexp_matches(trim(sale_total_price, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(sale_total_price, ' ') AS DECIMAL(12,2)) END AS sale_total_price,
       trim(store_name, ' ') AS store_name,
       trim(store_location, ' ') AS store_location,
       trim(store_city, ' ') AS store_city,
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
FROM r
)
SELECT * FROM (
  SELECT r.id, r.customer_first_name, r.customer_last_name, r.customer_age, r.customer_email, r.customer_country, r.customer_postal_code, r.customer_pet_type, r.customer_pet_name, r.customer_pet_breed, r.seller_first_name, r.seller_last_name, r.seller_email, r.seller_country, r.seller_postal_code, r.product_name, r.product_category, r.product_price, r.product_quantity, r.sale_date, r.sale_customer_id, r.sale_seller_id, r.sale_product_id, r.sale_quantity, r.sale_total_price, r.store_name, r.store_location, r.store_city, r.store_state, r.store_country, r.store_phone, r.store_email, r.pet_category, r.product_weight, r.product_color, r.product_size, r.product_brand, r.product_material, r.product_description, r.product_rating, r.product_reviews, r.product_release_date, r.product_expiry_date, r.supplier_name, r.supplier_contact, r.supplier_email, r.supplier_phone, r.supplier_address, r.supplier_city, r.supplier_country,
         concat_ws(',',
         CASE WHEN c.customer_first_name IS NULL THEN 'customer_first_name' END,
         CASE WHEN c.customer_last_name IS NULL THEN 'customer_last_name' END,
         CASE WHEN c.customer_age IS NULL THEN 'customer_age' END,
         CASE WHEN c.customer_email IS NULL THEN 'customer_email' END,
         CASE WHEN c.customer_country IS NULL THEN 'customer_country' END,
         CASE WHEN c.customer_pet_type IS NULL THEN 'customer_pet_type' END,
         CASE WHEN c.customer_pet_name IS NULL THEN 'customer_pet_name' END,
         CASE WHEN c.customer_pet_breed IS NULL THEN 'customer_pet_breed' END,
         CASE WHEN c.seller_first_name IS NULL THEN 'seller_first_name' END,
         CASE WHEN c.seller_last_name IS NULL THEN 'seller_last_name' END,
         CASE WHEN c.seller_email IS NULL THEN 'seller_email' END,
         CASE WHEN c.seller_country IS NULL THEN 'seller_country' END,
         CASE WHEN c.product_name IS NULL THEN 'product_name' END,
         CASE WHEN c.product_category IS NULL THEN 'product_category' END,
         CASE WHEN c.product_price IS NULL THEN 'product_price' END,
         CASE WHEN c.product_quantity IS NULL THEN 'product_quantity' END,
         CASE WHEN c.sale_date IS NULL THEN 'sale_date' END,
         CASE WHEN c.sale_quantity IS NULL THEN 'sale_quantity' END,
         CASE WHEN c.sale_total_price IS NULL THEN 'sale_total_price' END,
         CASE WHEN c.store_name IS NULL THEN 'store_name' END,
         CASE WHEN c.store_location IS NULL THEN 'store_location' END,
         CASE WHEN c.store_city IS NULL THEN 'store_city' END,
         CASE WHEN c.store_country IS NULL THEN 'store_country' END,
         CASE WHEN c.store_phone IS NULL THEN 'store_phone' END,
         CASE WHEN c.store_email IS NULL THEN 'store_email' END,
         CASE WHEN c.pet_category IS NULL THEN 'pet_category' END,
         CASE WHEN c.product_weight IS NULL THEN 'product_weight' END,
         CASE WHEN c.product_color IS NULL THEN 'product_color' END,
         CASE WHEN c.product_size IS NULL THEN 'product_size' END,
         CASE WHEN c.product_brand IS NULL THEN 'product_brand' END,
         CASE WHEN c.product_material IS NULL THEN 'product_material' END,
         CASE WHEN c.product_description IS NULL THEN 'product_description' END,
         CASE WHEN c.product_rating IS NULL THEN 'product_rating' END,
         CASE WHEN c.product_reviews IS NULL THEN 'product_reviews' END,
         CASE WHEN c.product_release_date IS NULL THEN 'product_release_date' END,
         CASE WHEN c.product_expiry_date IS NULL THEN 'product_expiry_date' END,
         CASE WHEN c.supplier_name IS NULL THEN 'supplier_name' END,
         CASE WHEN c.supplier_contact IS NULL THEN 'supplier_contact' END,
         CASE WHEN c.supplier_email IS NULL THEN 'supplier_email' END,
         CASE WHEN c.supplier_phone IS NULL THEN 'supplier_phone' END,
         CASE WHEN c.supplier_address IS NULL THEN 'supplier_address' END,
         CASE WHEN c.supplier_city IS NULL THEN 'supplier_city' END,
         CASE WHEN c.supplier_country IS NULL THEN 'supplier_country' END) AS failed_columns,
         CAST(r.row_number AS BIGINT) AS row_number
  FROM r JOIN c USING (row_number)
) WHERE failed_columns <> ''
)
SELECT failed_columns, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share_of_rejected
FROM q GROUP BY failed_columns
