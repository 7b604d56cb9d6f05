-- Per customer: first and last sale, sale count, distinct products, spend and units.
SELECT CAST(customer_id AS BIGINT) AS customer_id, min(date) AS first_date, max(date) AS last_date,
       count(*) AS sales, count(DISTINCT product_id) AS distinct_products,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS total_spent, CAST(sum(sale_quantity) AS BIGINT) AS total_units
FROM wh_sales_fact GROUP BY customer_id
