-- Sales per country of the product's supplier.
SELECT CURRENT_DATE AS as_of_date, u.country AS supplier_country,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_revenue, count(*) AS orders_count,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_items_sold
FROM wh_sales_fact f JOIN wh_product p ON p.id = f.product_id JOIN wh_supplier u ON u.id = p.supplier_id
GROUP BY u.country
