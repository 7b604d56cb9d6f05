-- Ten most reviewed products, ties by rating desc and id.
SELECT CURRENT_DATE AS as_of_date, CAST(id AS BIGINT) AS product_id, name AS product_name,
       category AS product_category, CAST(rating AS DECIMAL(4,2)) AS rating,
       CAST(reviews AS BIGINT) AS reviews_count
FROM wh_product
ORDER BY reviews DESC, rating DESC, id ASC
LIMIT 10
