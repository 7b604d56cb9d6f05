-- NULL count of every required warehouse column.
SELECT 'wh_customer_pet' AS table_name, 'not_null:id' AS constraint_name, CAST(count(*) - count(id) AS BIGINT) AS violations FROM wh_customer_pet
UNION ALL
SELECT 'wh_customer_pet' AS table_name, 'not_null:type' AS constraint_name, CAST(count(*) - count(type) AS BIGINT) AS violations FROM wh_customer_pet
UNION ALL
SELECT 'wh_customer_pet' AS table_name, 'not_null:name' AS constraint_name, CAST(count(*) - count(name) AS BIGINT) AS violations FROM wh_customer_pet
UNION ALL
SELECT 'wh_customer_pet' AS table_name, 'not_null:breed' AS constraint_name, CAST(count(*) - count(breed) AS BIGINT) AS violations FROM wh_customer_pet
UNION ALL
SELECT 'wh_customer_pet' AS table_name, 'not_null:category' AS constraint_name, CAST(count(*) - count(category) AS BIGINT) AS violations FROM wh_customer_pet
UNION ALL
SELECT 'wh_customer' AS table_name, 'not_null:id' AS constraint_name, CAST(count(*) - count(id) AS BIGINT) AS violations FROM wh_customer
UNION ALL
SELECT 'wh_customer' AS table_name, 'not_null:first_name' AS constraint_name, CAST(count(*) - count(first_name) AS BIGINT) AS violations FROM wh_customer
UNION ALL
SELECT 'wh_customer' AS table_name, 'not_null:last_name' AS constraint_name, CAST(count(*) - count(last_name) AS BIGINT) AS violations FROM wh_customer
UNION ALL
SELECT 'wh_customer' AS table_name, 'not_null:age' AS constraint_name, CAST(count(*) - count(age) AS BIGINT) AS violations FROM wh_customer
UNION ALL
SELECT 'wh_customer' AS table_name, 'not_null:email' AS constraint_name, CAST(count(*) - count(email) AS BIGINT) AS violations FROM wh_customer
UNION ALL
SELECT 'wh_customer' AS table_name, 'not_null:country' AS constraint_name, CAST(count(*) - count(country) AS BIGINT) AS violations FROM wh_customer
UNION ALL
SELECT 'wh_seller' AS table_name, 'not_null:id' AS constraint_name, CAST(count(*) - count(id) AS BIGINT) AS violations FROM wh_seller
UNION ALL
SELECT 'wh_seller' AS table_name, 'not_null:first_name' AS constraint_name, CAST(count(*) - count(first_name) AS BIGINT) AS violations FROM wh_seller
UNION ALL
SELECT 'wh_seller' AS table_name, 'not_null:last_name' AS constraint_name, CAST(count(*) - count(last_name) AS BIGINT) AS violations FROM wh_seller
UNION ALL
SELECT 'wh_seller' AS table_name, 'not_null:email' AS constraint_name, CAST(count(*) - count(email) AS BIGINT) AS violations FROM wh_seller
UNION ALL
SELECT 'wh_seller' AS table_name, 'not_null:country' AS constraint_name, CAST(count(*) - count(country) AS BIGINT) AS violations FROM wh_seller
UNION ALL
SELECT 'wh_store' AS table_name, 'not_null:id' AS constraint_name, CAST(count(*) - count(id) AS BIGINT) AS violations FROM wh_store
UNION ALL
SELECT 'wh_store' AS table_name, 'not_null:name' AS constraint_name, CAST(count(*) - count(name) AS BIGINT) AS violations FROM wh_store
UNION ALL
SELECT 'wh_store' AS table_name, 'not_null:location' AS constraint_name, CAST(count(*) - count(location) AS BIGINT) AS violations FROM wh_store
UNION ALL
SELECT 'wh_store' AS table_name, 'not_null:city' AS constraint_name, CAST(count(*) - count(city) AS BIGINT) AS violations FROM wh_store
UNION ALL
SELECT 'wh_store' AS table_name, 'not_null:country' AS constraint_name, CAST(count(*) - count(country) AS BIGINT) AS violations FROM wh_store
UNION ALL
SELECT 'wh_store' AS table_name, 'not_null:phone' AS constraint_name, CAST(count(*) - count(phone) AS BIGINT) AS violations FROM wh_store
UNION ALL
SELECT 'wh_store' AS table_name, 'not_null:email' AS constraint_name, CAST(count(*) - count(email) AS BIGINT) AS violations FROM wh_store
UNION ALL
SELECT 'wh_supplier' AS table_name, 'not_null:id' AS constraint_name, CAST(count(*) - count(id) AS BIGINT) AS violations FROM wh_supplier
UNION ALL
SELECT 'wh_supplier' AS table_name, 'not_null:name' AS constraint_name, CAST(count(*) - count(name) AS BIGINT) AS violations FROM wh_supplier
UNION ALL
SELECT 'wh_supplier' AS table_name, 'not_null:contact' AS constraint_name, CAST(count(*) - count(contact) AS BIGINT) AS violations FROM wh_supplier
UNION ALL
SELECT 'wh_supplier' AS table_name, 'not_null:email' AS constraint_name, CAST(count(*) - count(email) AS BIGINT) AS violations FROM wh_supplier
UNION ALL
SELECT 'wh_supplier' AS table_name, 'not_null:phone' AS constraint_name, CAST(count(*) - count(phone) AS BIGINT) AS violations FROM wh_supplier
UNION ALL
SELECT 'wh_supplier' AS table_name, 'not_null:address' AS constraint_name, CAST(count(*) - count(address) AS BIGINT) AS violations FROM wh_supplier
UNION ALL
SELECT 'wh_supplier' AS table_name, 'not_null:city' AS constraint_name, CAST(count(*) - count(city) AS BIGINT) AS violations FROM wh_supplier
UNION ALL
SELECT 'wh_supplier' AS table_name, 'not_null:country' AS constraint_name, CAST(count(*) - count(country) AS BIGINT) AS violations FROM wh_supplier
UNION ALL
SELECT 'wh_product' AS table_name, 'not_null:id' AS constraint_name, CAST(count(*) - count(id) AS BIGINT) AS violations FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'not_null:name' AS constraint_name, CAST(count(*) - count(name) AS BIGINT) AS violations FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'not_null:category' AS constraint_name, CAST(count(*) - count(category) AS BIGINT) AS violations FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'not_null:price' AS constraint_name, CAST(count(*) - count(price) AS BIGINT) AS violations FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'not_null:available_quantity' AS constraint_name, CAST(count(*) - count(available_quantity) AS BIGINT) AS violations FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'not_null:weight' AS constraint_name, CAST(count(*) - count(weight) AS BIGINT) AS violations FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'not_null:color' AS constraint_name, CAST(count(*) - count(color) AS BIGINT) AS violations FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'not_null:size' AS constraint_name, CAST(count(*) - count(size) AS BIGINT) AS violations FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'not_null:brand' AS constraint_name, CAST(count(*) - count(brand) AS BIGINT) AS violations FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'not_null:material' AS constraint_name, CAST(count(*) - count(material) AS BIGINT) AS violations FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'not_null:description' AS constraint_name, CAST(count(*) - count(description) AS BIGINT) AS violations FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'not_null:rating' AS constraint_name, CAST(count(*) - count(rating) AS BIGINT) AS violations FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'not_null:reviews' AS constraint_name, CAST(count(*) - count(reviews) AS BIGINT) AS violations FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'not_null:release_date' AS constraint_name, CAST(count(*) - count(release_date) AS BIGINT) AS violations FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'not_null:expiry_date' AS constraint_name, CAST(count(*) - count(expiry_date) AS BIGINT) AS violations FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'not_null:supplier_id' AS constraint_name, CAST(count(*) - count(supplier_id) AS BIGINT) AS violations FROM wh_product
UNION ALL
SELECT 'wh_sales_fact' AS table_name, 'not_null:id' AS constraint_name, CAST(count(*) - count(id) AS BIGINT) AS violations FROM wh_sales_fact
UNION ALL
SELECT 'wh_sales_fact' AS table_name, 'not_null:customer_id' AS constraint_name, CAST(count(*) - count(customer_id) AS BIGINT) AS violations FROM wh_sales_fact
UNION ALL
SELECT 'wh_sales_fact' AS table_name, 'not_null:seller_id' AS constraint_name, CAST(count(*) - count(seller_id) AS BIGINT) AS violations FROM wh_sales_fact
UNION ALL
SELECT 'wh_sales_fact' AS table_name, 'not_null:store_id' AS constraint_name, CAST(count(*) - count(store_id) AS BIGINT) AS violations FROM wh_sales_fact
UNION ALL
SELECT 'wh_sales_fact' AS table_name, 'not_null:product_id' AS constraint_name, CAST(count(*) - count(product_id) AS BIGINT) AS violations FROM wh_sales_fact
UNION ALL
SELECT 'wh_sales_fact' AS table_name, 'not_null:date' AS constraint_name, CAST(count(*) - count(date) AS BIGINT) AS violations FROM wh_sales_fact
UNION ALL
SELECT 'wh_sales_fact' AS table_name, 'not_null:sale_quantity' AS constraint_name, CAST(count(*) - count(sale_quantity) AS BIGINT) AS violations FROM wh_sales_fact
UNION ALL
SELECT 'wh_sales_fact' AS table_name, 'not_null:total_price' AS constraint_name, CAST(count(*) - count(total_price) AS BIGINT) AS violations FROM wh_sales_fact
