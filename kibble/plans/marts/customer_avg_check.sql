-- Mean sale amount (half up to 6 places, then to 2) and sale count per customer.
SELECT CURRENT_DATE AS as_of_date, CAST(c.id AS BIGINT) AS customer_id,
       concat_ws(' ', c.first_name, c.last_name) AS customer_name, c.country AS customer_country,
       CAST((((2 * CAST(sum(f.total_price) * 1000000 AS HUGEINT) + count(*)) // (2 * count(*)) + 5000) // 10000) * 0.01
            AS DECIMAL(18,2)) AS avg_check,
       count(*) AS orders_count
FROM wh_sales_fact f JOIN wh_customer c ON c.id = f.customer_id
GROUP BY c.id, c.first_name, c.last_name, c.country
