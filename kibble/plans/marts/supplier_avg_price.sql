-- Mean list price and product row count per supplier.
SELECT CURRENT_DATE AS as_of_date, CAST(u.id AS BIGINT) AS supplier_id, u.name AS supplier_name,
       u.country AS supplier_country,
       CAST((((2 * CAST(sum(p.price) * 1000000 AS HUGEINT) + count(*)) // (2 * count(*)) + 5000) // 10000) * 0.01
            AS DECIMAL(18,2)) AS avg_product_price,
       count(*) AS products_count
FROM wh_product p JOIN wh_supplier u ON u.id = p.supplier_id
GROUP BY u.id, u.name, u.country
