-- Mean sale amount and sale count per store.
SELECT CURRENT_DATE AS as_of_date, CAST(s.id AS BIGINT) AS store_id, s.name AS store_name,
       s.city AS store_city, s.country AS store_country,
       CAST((((2 * CAST(sum(f.total_price) * 1000000 AS HUGEINT) + count(*)) // (2 * count(*)) + 5000) // 10000) * 0.01
            AS DECIMAL(18,2)) AS avg_check,
       count(*) AS orders_count
FROM wh_sales_fact f JOIN wh_store s ON s.id = f.store_id
GROUP BY s.id, s.name, s.city, s.country
