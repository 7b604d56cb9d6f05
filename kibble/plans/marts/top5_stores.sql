-- Five stores with the most revenue.
SELECT CURRENT_DATE AS as_of_date, CAST(s.id AS BIGINT) AS store_id, s.name AS store_name,
       s.city AS store_city, s.country AS store_country,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_revenue, count(*) AS orders_count,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_items_sold
FROM wh_sales_fact f JOIN wh_store s ON s.id = f.store_id
GROUP BY s.id, s.name, s.city, s.country
ORDER BY total_revenue DESC, orders_count DESC, store_id ASC
LIMIT 5
