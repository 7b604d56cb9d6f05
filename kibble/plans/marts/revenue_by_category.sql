-- Revenue, units and sale count per product category.
SELECT CURRENT_DATE AS as_of_date, p.category AS product_category,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_units_sold, count(*) AS sales_count
FROM wh_sales_fact f JOIN wh_product p ON p.id = f.product_id
GROUP BY p.category
