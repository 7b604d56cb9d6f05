-- Groups of sales equal in every column but the id.
SELECT customer_id, seller_id, store_id, product_id, date, sale_quantity, total_price,
       count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM wh_sales_fact
GROUP BY customer_id, seller_id, store_id, product_id, date, sale_quantity, total_price
HAVING count(*) >= 2
