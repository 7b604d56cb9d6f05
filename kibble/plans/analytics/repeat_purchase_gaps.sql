-- Days between consecutive purchase days per customer, summarized by first-purchase month.
WITH days AS (SELECT DISTINCT customer_id, date FROM wh_sales_fact),
g AS (
  SELECT customer_id, date, date_diff('day', lag(date) OVER (PARTITION BY customer_id ORDER BY date), date) AS gap,
         min(date) OVER (PARTITION BY customer_id) AS first
  FROM days
),
c AS (
  SELECT customer_id, min(first) AS first, count(gap) AS gaps, sum(gap) AS gap_days, max(gap) AS max_gap
  FROM g GROUP BY customer_id
)
SELECT CAST(year(first) AS INTEGER) AS cohort_year, CAST(month(first) AS INTEGER) AS cohort_month,
       count(*) AS customers, count(*) FILTER (WHERE gaps > 0) AS repeat_customers,
       CAST(sum(gaps) AS BIGINT) AS gaps, CAST(sum(gap_days) AS DOUBLE) / sum(gaps) AS avg_gap_days,
       CAST(max(max_gap) AS INTEGER) AS max_gap_days
FROM c GROUP BY 1, 2
