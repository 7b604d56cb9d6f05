-- Store sales per city, per country and in total.
WITH s AS (
  SELECT st.country, st.city, f.total_price, f.sale_quantity
  FROM wh_sales_fact f JOIN wh_store st ON st.id = f.store_id
)
SELECT 'city' AS level, country AS store_country, city AS store_city,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS total_revenue, count(*) AS orders_count,
       CAST(sum(sale_quantity) AS BIGINT) AS total_items_sold
FROM s GROUP BY country, city
UNION ALL
SELECT 'country', country, NULL, CAST(sum(total_price) AS DECIMAL(38,2)), count(*), CAST(sum(sale_quantity) AS BIGINT)
FROM s GROUP BY country
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(total_price) AS DECIMAL(38,2)), count(*), CAST(sum(sale_quantity) AS BIGINT)
FROM s
