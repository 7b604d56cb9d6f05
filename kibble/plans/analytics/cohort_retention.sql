-- Distinct customers per first-purchase month still buying k months later.
WITH a AS (SELECT DISTINCT customer_id, year(date) * 12 + month(date) - 1 AS m FROM wh_sales_fact),
c AS (SELECT customer_id, min(m) AS c FROM a GROUP BY customer_id),
sizes AS (SELECT c, count(*) AS cohort_size FROM c GROUP BY c)
SELECT CAST(c.c // 12 AS INTEGER) AS cohort_year, CAST(c.c % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(a.m - c.c AS INTEGER) AS month_offset, count(*) AS customers, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c USING (customer_id) JOIN sizes s ON s.c = c.c
GROUP BY c.c, a.m - c.c
