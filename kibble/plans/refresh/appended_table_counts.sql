-- Row counts of the seven warehouse tables appended to the database.
SELECT 'customer_pet' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM wh_customer_pet
UNION ALL
SELECT 'supplier' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM wh_supplier
UNION ALL
SELECT 'seller' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM wh_seller
UNION ALL
SELECT 'store' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM wh_store
UNION ALL
SELECT 'customer' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM wh_customer
UNION ALL
SELECT 'product' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM wh_product
UNION ALL
SELECT 'sales_fact' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM wh_sales_fact
