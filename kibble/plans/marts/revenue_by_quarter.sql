-- Revenue and sale count per calendar quarter.
SELECT CURRENT_DATE AS as_of_date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(sum(total_price) AS DECIMAL(18,2)) AS total_revenue, count(*) AS orders_count
FROM wh_sales_fact
GROUP BY 2, 3
ORDER BY 2, 3
