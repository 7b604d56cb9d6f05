-- Revenue and sale count by the buyer's pet category and the product category.
SELECT pet.category AS pet_category, p.category AS product_category,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_revenue, count(*) AS orders_count
FROM wh_sales_fact f
JOIN wh_product p ON p.id = f.product_id
JOIN wh_customer c ON c.id = f.customer_id
LEFT JOIN wh_customer_pet pet ON pet.id = c.customer_pet_id
GROUP BY pet.category, p.category
