-- Ten highest and ten lowest rated products, ties by reviews desc and id.
(SELECT CURRENT_DATE AS as_of_date, 'highest' AS extreme_type, CAST(id AS BIGINT) AS product_id,
        name AS product_name, category AS product_category, CAST(rating AS DECIMAL(4,2)) AS rating,
        CAST(reviews AS BIGINT) AS reviews_count
 FROM wh_product ORDER BY rating DESC, reviews DESC, id ASC LIMIT 10)
UNION ALL
(SELECT CURRENT_DATE AS as_of_date, 'lowest' AS extreme_type, CAST(id AS BIGINT) AS product_id,
        name AS product_name, category AS product_category, CAST(rating AS DECIMAL(4,2)) AS rating,
        CAST(reviews AS BIGINT) AS reviews_count
 FROM wh_product ORDER BY rating ASC, reviews DESC, id ASC LIMIT 10)
