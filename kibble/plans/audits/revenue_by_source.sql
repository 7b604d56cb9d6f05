-- Total revenue and sale count of the fact and of each mart that partitions it.
WITH f AS (
  SELECT f.*, p.category, p.supplier_id FROM wh_sales_fact f JOIN wh_product p ON p.id = f.product_id
),
by_category AS (SELECT category, sum(total_price) AS r, count(*) AS n FROM f GROUP BY category),
by_month AS (SELECT year(date), month(date), sum(total_price) AS r, count(*) AS n FROM wh_sales_fact GROUP BY 1, 2),
by_year AS (SELECT year(date), sum(total_price) AS r, count(*) AS n FROM wh_sales_fact GROUP BY 1),
by_quarter AS (SELECT year(date), quarter(date), sum(total_price) AS r, count(*) AS n FROM wh_sales_fact GROUP BY 1, 2),
by_city AS (
  SELECT s.country, s.city, sum(f.total_price) AS r, count(*) AS n
  FROM wh_sales_fact f JOIN wh_store s ON s.id = f.store_id GROUP BY s.country, s.city
),
by_supplier_country AS (
  SELECT u.country, sum(f.total_price) AS r, count(*) AS n
  FROM f JOIN wh_supplier u ON u.id = f.supplier_id GROUP BY u.country
)
SELECT 'wh_sales_fact' AS source_name, CAST(sum(total_price) AS DECIMAL(38,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS orders FROM wh_sales_fact
UNION ALL SELECT 'dm_revenue_by_category', CAST(sum(CAST(r AS DECIMAL(18,2))) AS DECIMAL(38,2)), CAST(sum(n) AS BIGINT) FROM by_category
UNION ALL SELECT 'dm_sales_monthly_trend', CAST(sum(CAST(r AS DECIMAL(18,2))) AS DECIMAL(38,2)), CAST(sum(n) AS BIGINT) FROM by_month
UNION ALL SELECT 'dm_sales_yearly_trend', CAST(sum(CAST(r AS DECIMAL(18,2))) AS DECIMAL(38,2)), CAST(sum(n) AS BIGINT) FROM by_year
UNION ALL SELECT 'dm_revenue_by_quarter', CAST(sum(CAST(r AS DECIMAL(18,2))) AS DECIMAL(38,2)), CAST(sum(n) AS BIGINT) FROM by_quarter
UNION ALL SELECT 'dm_store_sales_distribution', CAST(sum(CAST(r AS DECIMAL(18,2))) AS DECIMAL(38,2)), CAST(sum(n) AS BIGINT) FROM by_city
UNION ALL SELECT 'dm_supplier_country_sales', CAST(sum(CAST(r AS DECIMAL(18,2))) AS DECIMAL(38,2)), CAST(sum(n) AS BIGINT) FROM by_supplier_country
