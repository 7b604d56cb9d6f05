-- Child rows whose non-NULL reference finds no parent, per warehouse link.
SELECT 'wh_customer' AS table_name, 'foreign_key:customer_pet_id' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM wh_customer c WHERE c.customer_pet_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_customer_pet p WHERE p.id = c.customer_pet_id)
UNION ALL
SELECT 'wh_product' AS table_name, 'foreign_key:supplier_id' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM wh_product c WHERE c.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_supplier p WHERE p.id = c.supplier_id)
UNION ALL
SELECT 'wh_sales_fact' AS table_name, 'foreign_key:customer_id' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM wh_sales_fact c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_customer p WHERE p.id = c.customer_id)
UNION ALL
SELECT 'wh_sales_fact' AS table_name, 'foreign_key:seller_id' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM wh_sales_fact c WHERE c.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_seller p WHERE p.id = c.seller_id)
UNION ALL
SELECT 'wh_sales_fact' AS table_name, 'foreign_key:store_id' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM wh_sales_fact c WHERE c.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_store p WHERE p.id = c.store_id)
UNION ALL
SELECT 'wh_sales_fact' AS table_name, 'foreign_key:product_id' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM wh_sales_fact c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_product p WHERE p.id = c.product_id)
