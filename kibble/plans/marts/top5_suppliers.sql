-- Five suppliers whose products earned the most.
SELECT CURRENT_DATE AS as_of_date, CAST(u.id AS BIGINT) AS supplier_id, u.name AS supplier_name,
       u.country AS supplier_country, CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_revenue,
       count(*) AS orders_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_items_sold
FROM wh_sales_fact f JOIN wh_product p ON p.id = f.product_id JOIN wh_supplier u ON u.id = p.supplier_id
GROUP BY u.id, u.name, u.country
ORDER BY total_revenue DESC, orders_count DESC, supplier_id ASC
LIMIT 5
