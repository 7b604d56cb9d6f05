-- Monthly revenue and the cumulative revenue through each month.
WITH m AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, sum(total_price) AS r
  FROM wh_sales_fact GROUP BY 1, 2
)
SELECT year, month, CAST(r AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(r) OVER (ORDER BY year, month) AS DECIMAL(38,2)) AS running_revenue
FROM m
