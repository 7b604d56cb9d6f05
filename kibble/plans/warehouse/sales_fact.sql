-- Every valid sale keyed to its six dimensions, repeats kept, numbered in date order.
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
),
pets AS (
  SELECT CAST(row_number() OVER (ORDER BY type NULLS FIRST, name NULLS FIRST, breed NULLS FIRST, category NULLS FIRST) AS INTEGER) AS id, type, name, breed, category
  FROM (SELECT DISTINCT customer_pet_type AS type, customer_pet_name AS name, customer_pet_breed AS breed, pet_category AS category FROM valid)
),
suppliers AS (
  SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, contact NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, address NULLS FIRST, city NULLS FIRST, country NULLS FIRST) AS INTEGER) AS id, name, contact, email, phone, address, city, country
  FROM (SELECT DISTINCT supplier_name AS name, supplier_contact AS contact, supplier_email AS email, supplier_phone AS phone, supplier_address AS address, supplier_city AS city, supplier_country AS country FROM valid)
),
sellers AS (
  SELECT CAST(row_number() OVER (ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, country NULLS FIRST, postal_code NULLS FIRST) AS INTEGER) AS id, first_name, last_name, email, country, postal_code
  FROM (SELECT DISTINCT seller_first_name AS first_name, seller_last_name AS last_name, seller_email AS email, seller_country AS country, seller_postal_code AS postal_code FROM valid)
),
stores AS (
  SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, location NULLS FIRST, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST, phone NULLS FIRST, email NULLS FIRST) AS INTEGER) AS id, name, location, city, state, country, phone, email
  FROM (SELECT DISTINCT store_name AS name, store_location AS location, store_city AS city, store_state AS state, store_country AS country, store_phone AS phone, store_email AS email FROM valid)
),
customers AS (
  SELECT CAST(row_number() OVER (ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, age NULLS FIRST, email NULLS FIRST, country NULLS FIRST, postal_code NULLS FIRST, customer_pet_id NULLS FIRST) AS INTEGER) AS id, *
  FROM (SELECT DISTINCT v.customer_first_name AS first_name, v.customer_last_name AS last_name, v.customer_age AS age, v.customer_email AS email, v.customer_country AS country, v.customer_postal_code AS postal_code, p.id AS customer_pet_id, v.customer_pet_type, v.customer_pet_name, v.customer_pet_breed, v.pet_category
        FROM valid v JOIN pets p ON v.customer_pet_type = p.type AND v.customer_pet_name = p.name AND v.customer_pet_breed = p.breed AND v.pet_category = p.category)
),
products AS (
  SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, category NULLS FIRST, price NULLS FIRST, available_quantity NULLS FIRST, weight NULLS FIRST, color NULLS FIRST, size NULLS FIRST, brand NULLS FIRST, material NULLS FIRST, description NULLS FIRST, rating NULLS FIRST, reviews NULLS FIRST, release_date NULLS FIRST, expiry_date NULLS FIRST, supplier_id NULLS FIRST) AS INTEGER) AS id, *
  FROM (SELECT DISTINCT v.product_name AS name, v.product_category AS category, v.product_price AS price, v.product_quantity AS available_quantity, v.product_weight AS weight, v.product_color AS color, v.product_size AS size, v.product_brand AS brand, v.product_material AS material, v.product_description AS description, v.product_rating AS rating, v.product_reviews AS reviews, v.product_release_date AS release_date, v.product_expiry_date AS expiry_date, u.id AS supplier_id, v.supplier_name, v.supplier_contact, v.supplier_email, v.supplier_phone, v.supplier_address, v.supplier_city, v.supplier_country
        FROM valid v JOIN suppliers u ON v.supplier_name = u.name AND v.supplier_contact = u.contact AND v.supplier_email = u.email AND v.supplier_phone = u.phone AND v.supplier_address = u.address AND v.supplier_city = u.city AND v.supplier_country = u.country)
),
f AS (
  SELECT c.id AS customer_id, se.id AS seller_id, st.id AS store_id, pr.id AS product_id,
         v.sale_date AS date, v.sale_quantity, v.sale_total_price AS total_price
  FROM valid v
  JOIN customers c ON v.customer_first_name = c.first_name AND v.customer_last_name = c.last_name AND v.customer_age = c.age AND v.customer_email = c.email AND v.customer_country = c.country AND v.customer_postal_code IS NOT DISTINCT FROM c.postal_code AND v.customer_pet_type = c.customer_pet_type AND v.customer_pet_name = c.customer_pet_name AND v.customer_pet_breed = c.customer_pet_breed AND v.pet_category = c.pet_category
  JOIN sellers se ON v.seller_first_name = se.first_name AND v.seller_last_name = se.last_name AND v.seller_email = se.email AND v.seller_country = se.country AND v.seller_postal_code IS NOT DISTINCT FROM se.postal_code
  JOIN stores st ON v.store_name = st.name AND v.store_location = st.location AND v.store_city = st.city AND v.store_state IS NOT DISTINCT FROM st.state AND v.store_country = st.country AND v.store_phone = st.phone AND v.store_email = st.email
  JOIN products pr ON v.product_name = pr.name AND v.product_category = pr.category AND v.product_price = pr.price AND v.product_quantity = pr.available_quantity AND v.product_weight = pr.weight AND v.product_color = pr.color AND v.product_size = pr.size AND v.product_brand = pr.brand AND v.product_material = pr.material AND v.product_description = pr.description AND v.product_rating = pr.rating AND v.product_reviews = pr.reviews AND v.product_release_date = pr.release_date AND v.product_expiry_date = pr.expiry_date AND v.supplier_name = pr.supplier_name AND v.supplier_contact = pr.supplier_contact AND v.supplier_email = pr.supplier_email AND v.supplier_phone = pr.supplier_phone AND v.supplier_address = pr.supplier_address AND v.supplier_city = pr.supplier_city AND v.supplier_country = pr.supplier_country
)
SELECT CAST(row_number() OVER (ORDER BY date, customer_id, seller_id, store_id, product_id, sale_quantity, total_price) AS BIGINT) AS id,
       customer_id, seller_id, store_id, product_id, date, sale_quantity, total_price
FROM f
