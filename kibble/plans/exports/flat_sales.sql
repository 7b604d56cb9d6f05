-- One wide row per sale: the fact with the attributes of every row its keys name.
SELECT
    f.id AS id, customer.first_name AS customer_first_name, customer.last_name AS customer_last_name,
    customer.age AS customer_age, customer.email AS customer_email, customer.country AS customer_country,
    customer.postal_code AS customer_postal_code, pet.type AS customer_pet_type, pet.name AS customer_pet_name,
    pet.breed AS customer_pet_breed, seller.first_name AS seller_first_name,
    seller.last_name AS seller_last_name, seller.email AS seller_email, seller.country AS seller_country,
    seller.postal_code AS seller_postal_code, product.name AS product_name,
    product.category AS product_category, product.price AS product_price,
    product.available_quantity AS product_quantity, f.date AS sale_date, f.customer_id AS sale_customer_id,
    f.seller_id AS sale_seller_id, f.product_id AS sale_product_id, f.sale_quantity AS sale_quantity,
    f.total_price AS sale_total_price, store.name AS store_name, store.location AS store_location,
    store.city AS store_city, store.state AS store_state, store.country AS store_country,
    store.phone AS store_phone, store.email AS store_email, pet.category AS pet_category,
    product.weight AS product_weight, product.color AS product_color, product.size AS product_size,
    product.brand AS product_brand, product.material AS product_material,
    product.description AS product_description, product.rating AS product_rating,
    product.reviews AS product_reviews, product.release_date AS product_release_date,
    product.expiry_date AS product_expiry_date, supplier.name AS supplier_name,
    supplier.contact AS supplier_contact, supplier.email AS supplier_email, supplier.phone AS supplier_phone,
    supplier.address AS supplier_address, supplier.city AS supplier_city, supplier.country AS supplier_country
FROM wh_sales_fact f
LEFT JOIN wh_customer customer ON customer.id = f.customer_id
LEFT JOIN wh_customer_pet pet ON pet.id = customer.customer_pet_id
LEFT JOIN wh_seller seller ON seller.id = f.seller_id
LEFT JOIN wh_store store ON store.id = f.store_id
LEFT JOIN wh_product product ON product.id = f.product_id
LEFT JOIN wh_supplier supplier ON supplier.id = product.supplier_id
