-- Category revenue with one column per year 2021 to 2024.
SELECT p.category AS product_category,
       CAST(sum(CASE WHEN year(f.date) = 2021 THEN f.total_price END) AS DECIMAL(18,2)) AS rev_2021,
       CAST(sum(CASE WHEN year(f.date) = 2022 THEN f.total_price END) AS DECIMAL(18,2)) AS rev_2022,
       CAST(sum(CASE WHEN year(f.date) = 2023 THEN f.total_price END) AS DECIMAL(18,2)) AS rev_2023,
       CAST(sum(CASE WHEN year(f.date) = 2024 THEN f.total_price END) AS DECIMAL(18,2)) AS rev_2024
FROM wh_sales_fact f JOIN wh_product p ON p.id = f.product_id
GROUP BY p.category
