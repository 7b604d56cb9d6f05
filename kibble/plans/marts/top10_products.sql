-- Ten best-selling products by units, then revenue, then id.
SELECT CURRENT_DATE AS as_of_date, CAST(p.id AS BIGINT) AS product_id, p.name AS product_name,
       p.category AS product_category, CAST(sum(f.sale_quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_revenue, count(*) AS sales_count
FROM wh_sales_fact f JOIN wh_product p ON p.id = f.product_id
GROUP BY p.id, p.name, p.category
ORDER BY total_units_sold DESC, total_revenue DESC, product_id ASC
LIMIT 10
