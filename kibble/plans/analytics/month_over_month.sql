-- Monthly revenue, the previous calendar month's revenue, and the relative change.
WITH m AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         year(date) * 12 + month(date) - 1 AS idx, sum(total_price) AS r
  FROM wh_sales_fact GROUP BY 1, 2, 3
)
SELECT a.year, a.month, CAST(a.r AS DECIMAL(18,2)) AS total_revenue,
       CAST(b.r AS DECIMAL(18,2)) AS previous_revenue,
       CASE WHEN b.r <> 0 THEN (CAST(a.r AS DOUBLE) - CAST(b.r AS DOUBLE)) / CAST(b.r AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON b.idx = a.idx - 1
