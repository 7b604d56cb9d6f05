-- The product version valid on each sale's date, found among all versions of the product sold.
WITH versions AS (
    SELECT p.id, p.available_quantity, p.rating,
        dense_rank() OVER (ORDER BY name, category, price, weight, color, size, brand, material, description,
                                    reviews, release_date, expiry_date, supplier_id) AS product,
        (SELECT min(date) FROM wh_sales_fact f WHERE f.product_id = p.id) AS start
    FROM wh_product p
),
valid AS (
    SELECT *, lead(start) OVER (PARTITION BY product ORDER BY start) AS next
    FROM (SELECT * FROM versions WHERE start IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY product, start ORDER BY id DESC) = 1)
)
SELECT f.id AS sale_id, f.date, f.product_id AS sold_product_id, v.id AS valid_product_id, v.start AS valid_from,
    CAST(v.next - 1 AS DATE) AS valid_to, v.available_quantity, v.rating
FROM wh_sales_fact f
JOIN versions s ON s.id = f.product_id
JOIN valid v ON v.product = s.product AND f.date >= v.start AND (v.next IS NULL OR f.date < v.next)
