-- Row counts of the nineteen marts.
SELECT 'dm_top10_products' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, CAST(p.id AS BIGINT) AS product_id, p.name AS product_name,
       p.category AS product_category, CAST(sum(f.sale_quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_revenue, count(*) AS sales_count
FROM wh_sales_fact f JOIN wh_product p ON p.id = f.product_id
GROUP BY p.id, p.name, p.category
ORDER BY total_units_sold DESC, total_revenue DESC, product_id ASC
LIMIT 10
)
UNION ALL
SELECT 'dm_revenue_by_category' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, p.category AS product_category,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_units_sold, count(*) AS sales_count
FROM wh_sales_fact f JOIN wh_product p ON p.id = f.product_id
GROUP BY p.category
)
UNION ALL
SELECT 'dm_product_rating_reviews' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, CAST(id AS BIGINT) AS product_id, name AS product_name,
       category AS product_category, CAST(rating AS DECIMAL(4,2)) AS avg_rating,
       CAST(reviews AS BIGINT) AS reviews_count
FROM wh_product
)
UNION ALL
SELECT 'dm_top10_customers' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, CAST(c.id AS BIGINT) AS customer_id,
       concat_ws(' ', c.first_name, c.last_name) AS customer_name, c.country AS customer_country,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_purchase_amount,
       count(*) AS orders_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_items_bought
FROM wh_sales_fact f JOIN wh_customer c ON c.id = f.customer_id
GROUP BY c.id, c.first_name, c.last_name, c.country
ORDER BY total_purchase_amount DESC, orders_count DESC, customer_id ASC
LIMIT 10
)
UNION ALL
SELECT 'dm_customer_country_distribution' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, country AS customer_country, count(*) AS customers_count
FROM wh_customer
GROUP BY country
)
UNION ALL
SELECT 'dm_customer_avg_check' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, CAST(c.id AS BIGINT) AS customer_id,
       concat_ws(' ', c.first_name, c.last_name) AS customer_name, c.country AS customer_country,
       CAST((((2 * CAST(sum(f.total_price) * 1000000 AS HUGEINT) + count(*)) // (2 * count(*)) + 5000) // 10000) * 0.01
            AS DECIMAL(18,2)) AS avg_check,
       count(*) AS orders_count
FROM wh_sales_fact f JOIN wh_customer c ON c.id = f.customer_id
GROUP BY c.id, c.first_name, c.last_name, c.country
)
UNION ALL
SELECT 'dm_sales_monthly_trend' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(total_price) AS DECIMAL(18,2)) AS total_revenue, count(*) AS orders_count,
       CAST(sum(sale_quantity) AS BIGINT) AS total_items_sold
FROM wh_sales_fact
GROUP BY 2, 3
ORDER BY 2, 3
)
UNION ALL
SELECT 'dm_sales_yearly_trend' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, CAST(year(date) AS INTEGER) AS year,
       CAST(sum(total_price) AS DECIMAL(18,2)) AS total_revenue, count(*) AS orders_count,
       CAST(sum(sale_quantity) AS BIGINT) AS total_items_sold
FROM wh_sales_fact
GROUP BY 2
ORDER BY 2
)
UNION ALL
SELECT 'dm_revenue_by_quarter' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(sum(total_price) AS DECIMAL(18,2)) AS total_revenue, count(*) AS orders_count
FROM wh_sales_fact
GROUP BY 2, 3
ORDER BY 2, 3
)
UNION ALL
SELECT 'dm_avg_order_size_by_month' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST((((2 * CAST(sum(total_price) * 1000000 AS HUGEINT) + count(*)) // (2 * count(*)) + 5000) // 10000) * 0.01
            AS DECIMAL(18,2)) AS avg_order_value,
       CAST(((200 * CAST(sum(sale_quantity) AS HUGEINT) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(18,2))
            AS avg_items_per_order
FROM wh_sales_fact
GROUP BY 2, 3
ORDER BY 2, 3
)
UNION ALL
SELECT 'dm_top5_stores' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, CAST(s.id AS BIGINT) AS store_id, s.name AS store_name,
       s.city AS store_city, s.country AS store_country,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_revenue, count(*) AS orders_count,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_items_sold
FROM wh_sales_fact f JOIN wh_store s ON s.id = f.store_id
GROUP BY s.id, s.name, s.city, s.country
ORDER BY total_revenue DESC, orders_count DESC, store_id ASC
LIMIT 5
)
UNION ALL
SELECT 'dm_store_sales_distribution' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, s.country AS store_country, s.city AS store_city,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_revenue, count(*) AS orders_count,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_items_sold
FROM wh_sales_fact f JOIN wh_store s ON s.id = f.store_id
GROUP BY s.country, s.city
)
UNION ALL
SELECT 'dm_store_avg_check' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, CAST(s.id AS BIGINT) AS store_id, s.name AS store_name,
       s.city AS store_city, s.country AS store_country,
       CAST((((2 * CAST(sum(f.total_price) * 1000000 AS HUGEINT) + count(*)) // (2 * count(*)) + 5000) // 10000) * 0.01
            AS DECIMAL(18,2)) AS avg_check,
       count(*) AS orders_count
FROM wh_sales_fact f JOIN wh_store s ON s.id = f.store_id
GROUP BY s.id, s.name, s.city, s.country
)
UNION ALL
SELECT 'dm_top5_suppliers' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, CAST(u.id AS BIGINT) AS supplier_id, u.name AS supplier_name,
       u.country AS supplier_country, CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_revenue,
       count(*) AS orders_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_items_sold
FROM wh_sales_fact f JOIN wh_product p ON p.id = f.product_id JOIN wh_supplier u ON u.id = p.supplier_id
GROUP BY u.id, u.name, u.country
ORDER BY total_revenue DESC, orders_count DESC, supplier_id ASC
LIMIT 5
)
UNION ALL
SELECT 'dm_supplier_avg_price' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, CAST(u.id AS BIGINT) AS supplier_id, u.name AS supplier_name,
       u.country AS supplier_country,
       CAST((((2 * CAST(sum(p.price) * 1000000 AS HUGEINT) + count(*)) // (2 * count(*)) + 5000) // 10000) * 0.01
            AS DECIMAL(18,2)) AS avg_product_price,
       count(*) AS products_count
FROM wh_product p JOIN wh_supplier u ON u.id = p.supplier_id
GROUP BY u.id, u.name, u.country
)
UNION ALL
SELECT 'dm_supplier_country_sales' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, u.country AS supplier_country,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_revenue, count(*) AS orders_count,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_items_sold
FROM wh_sales_fact f JOIN wh_product p ON p.id = f.product_id JOIN wh_supplier u ON u.id = p.supplier_id
GROUP BY u.country
)
UNION ALL
SELECT 'dm_product_rating_extremes' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
(SELECT CURRENT_DATE AS as_of_date, 'highest' AS extreme_type, CAST(id AS BIGINT) AS product_id,
        name AS product_name, category AS product_category, CAST(rating AS DECIMAL(4,2)) AS rating,
        CAST(reviews AS BIGINT) AS reviews_count
 FROM wh_product ORDER BY rating DESC, reviews DESC, id ASC LIMIT 10)
UNION ALL
(SELECT CURRENT_DATE AS as_of_date, 'lowest' AS extreme_type, CAST(id AS BIGINT) AS product_id,
        name AS product_name, category AS product_category, CAST(rating AS DECIMAL(4,2)) AS rating,
        CAST(reviews AS BIGINT) AS reviews_count
 FROM wh_product ORDER BY rating ASC, reviews DESC, id ASC LIMIT 10)
)
UNION ALL
SELECT 'dm_rating_sales_correlation' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
WITH points AS (
  SELECT CAST(p.rating AS DOUBLE) AS x, CAST(sum(f.sale_quantity) AS DOUBLE) AS y
  FROM wh_sales_fact f JOIN wh_product p ON p.id = f.product_id
  GROUP BY p.id, p.rating
)
SELECT CURRENT_DATE AS as_of_date,
       covar_pop(x, y) / NULLIF(stddev_pop(x) * stddev_pop(y), 0) AS rating_sales_correlation
FROM points
)
UNION ALL
SELECT 'dm_top_reviewed_products' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CURRENT_DATE AS as_of_date, CAST(id AS BIGINT) AS product_id, name AS product_name,
       category AS product_category, CAST(rating AS DECIMAL(4,2)) AS rating,
       CAST(reviews AS BIGINT) AS reviews_count
FROM wh_product
ORDER BY reviews DESC, rating DESC, id ASC
LIMIT 10
)
