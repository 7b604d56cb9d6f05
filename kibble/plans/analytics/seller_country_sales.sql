-- Revenue, sale count, units and selling sellers per seller country.
SELECT s.country AS seller_country, CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_revenue,
       count(*) AS orders_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_items_sold,
       count(DISTINCT s.id) AS sellers_count
FROM wh_sales_fact f JOIN wh_seller s ON s.id = f.seller_id
GROUP BY s.country
