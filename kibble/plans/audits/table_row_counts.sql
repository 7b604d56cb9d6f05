-- Row count of the staging table and each warehouse table.
SELECT 'sale_rows' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM sale_rows
UNION ALL
SELECT 'wh_customer_pet', CAST(count(*) AS BIGINT) FROM wh_customer_pet
UNION ALL
SELECT 'wh_customer', CAST(count(*) AS BIGINT) FROM wh_customer
UNION ALL
SELECT 'wh_seller', CAST(count(*) AS BIGINT) FROM wh_seller
UNION ALL
SELECT 'wh_store', CAST(count(*) AS BIGINT) FROM wh_store
UNION ALL
SELECT 'wh_supplier', CAST(count(*) AS BIGINT) FROM wh_supplier
UNION ALL
SELECT 'wh_product', CAST(count(*) AS BIGINT) FROM wh_product
UNION ALL
SELECT 'wh_sales_fact', CAST(count(*) AS BIGINT) FROM wh_sales_fact
