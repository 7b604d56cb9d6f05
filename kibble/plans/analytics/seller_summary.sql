-- Revenue, sale count and units per seller.
SELECT CAST(s.id AS BIGINT) AS seller_id, concat_ws(' ', s.first_name, s.last_name) AS seller_name,
       s.country AS seller_country, CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_revenue,
       count(*) AS orders_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_items_sold
FROM wh_sales_fact f JOIN wh_seller s ON s.id = f.seller_id
GROUP BY s.id, s.first_name, s.last_name, s.country
