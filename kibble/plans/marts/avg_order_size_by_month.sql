-- Mean amount and mean quantity per sale by month, both rounded half up with integer arithmetic.
SELECT CURRENT_DATE AS as_of_date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST((((2 * CAST(sum(total_price) * 1000000 AS HUGEINT) + count(*)) // (2 * count(*)) + 5000) // 10000) * 0.01
            AS DECIMAL(18,2)) AS avg_order_value,
       CAST(((200 * CAST(sum(sale_quantity) AS HUGEINT) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(18,2))
            AS avg_items_per_order
FROM wh_sales_fact
GROUP BY 2, 3
ORDER BY 2, 3
