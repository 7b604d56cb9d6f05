-- Unordered product pairs with the number of distinct customers who bought both (at least 5).
WITH cp AS (SELECT DISTINCT customer_id, product_id FROM wh_sales_fact)
SELECT CAST(a.product_id AS BIGINT) AS product_a, CAST(b.product_id AS BIGINT) AS product_b,
       count(*) AS customers
FROM cp a JOIN cp b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id
HAVING count(*) >= 5
