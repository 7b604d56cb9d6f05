-- The monthly trend mart for run dates 2024-12-30 and 2024-12-31, each once.
SELECT d.as_of_date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(total_price) AS DECIMAL(18,2)) AS total_revenue, count(*) AS orders_count,
       CAST(sum(sale_quantity) AS BIGINT) AS total_items_sold
FROM wh_sales_fact, (VALUES (DATE '2024-12-30'), (DATE '2024-12-31')) d(as_of_date)
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
