-- Product names with several rows for one supplier.
SELECT name, CAST(supplier_id AS BIGINT) AS supplier_id, count(*) AS versions,
       CAST(min(id) AS BIGINT) AS first_id, CAST(max(id) AS BIGINT) AS last_id,
       min(rating) AS min_rating, max(rating) AS max_rating,
       min(available_quantity) AS min_quantity, max(available_quantity) AS max_quantity
FROM wh_product GROUP BY name, supplier_id HAVING count(*) >= 2
