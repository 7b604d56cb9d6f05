-- Every product's stored rating and review count.
SELECT CURRENT_DATE AS as_of_date, CAST(id AS BIGINT) AS product_id, name AS product_name,
       category AS product_category, CAST(rating AS DECIMAL(4,2)) AS avg_rating,
       CAST(reviews AS BIGINT) AS reviews_count
FROM wh_product
