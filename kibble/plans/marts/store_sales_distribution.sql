-- Sales per store country and city.
SELECT CURRENT_DATE AS as_of_date, s.country AS store_country, s.city AS store_city,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_revenue, count(*) AS orders_count,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_items_sold
FROM wh_sales_fact f JOIN wh_store s ON s.id = f.store_id
GROUP BY s.country, s.city
