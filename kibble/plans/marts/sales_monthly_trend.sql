-- Revenue, sale count and units per calendar month.
SELECT CURRENT_DATE AS as_of_date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(total_price) AS DECIMAL(18,2)) AS total_revenue, count(*) AS orders_count,
       CAST(sum(sale_quantity) AS BIGINT) AS total_items_sold
FROM wh_sales_fact
GROUP BY 2, 3
ORDER BY 2, 3
