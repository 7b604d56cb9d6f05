-- Rows with a NULL id or an id that occurs more than once, per warehouse table.
SELECT 'wh_customer_pet' AS table_name, 'primary_key:id' AS constraint_name, CAST(coalesce(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM (SELECT id, count(*) AS n FROM wh_customer_pet GROUP BY id)
UNION ALL
SELECT 'wh_customer' AS table_name, 'primary_key:id' AS constraint_name, CAST(coalesce(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM (SELECT id, count(*) AS n FROM wh_customer GROUP BY id)
UNION ALL
SELECT 'wh_seller' AS table_name, 'primary_key:id' AS constraint_name, CAST(coalesce(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM (SELECT id, count(*) AS n FROM wh_seller GROUP BY id)
UNION ALL
SELECT 'wh_store' AS table_name, 'primary_key:id' AS constraint_name, CAST(coalesce(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM (SELECT id, count(*) AS n FROM wh_store GROUP BY id)
UNION ALL
SELECT 'wh_supplier' AS table_name, 'primary_key:id' AS constraint_name, CAST(coalesce(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM (SELECT id, count(*) AS n FROM wh_supplier GROUP BY id)
UNION ALL
SELECT 'wh_product' AS table_name, 'primary_key:id' AS constraint_name, CAST(coalesce(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM (SELECT id, count(*) AS n FROM wh_product GROUP BY id)
UNION ALL
SELECT 'wh_sales_fact' AS table_name, 'primary_key:id' AS constraint_name, CAST(coalesce(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM (SELECT id, count(*) AS n FROM wh_sales_fact GROUP BY id)
