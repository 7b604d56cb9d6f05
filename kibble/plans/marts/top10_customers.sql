-- Ten customers with the largest total spend.
SELECT CURRENT_DATE AS as_of_date, CAST(c.id AS BIGINT) AS customer_id,
       concat_ws(' ', c.first_name, c.last_name) AS customer_name, c.country AS customer_country,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_purchase_amount,
       count(*) AS orders_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_items_bought
FROM wh_sales_fact f JOIN wh_customer c ON c.id = f.customer_id
GROUP BY c.id, c.first_name, c.last_name, c.country
ORDER BY total_purchase_amount DESC, orders_count DESC, customer_id ASC
LIMIT 10
