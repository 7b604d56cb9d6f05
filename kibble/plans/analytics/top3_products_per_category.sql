-- The three products with most revenue in each category.
WITH p AS (
  SELECT pr.category AS product_category, CAST(pr.id AS BIGINT) AS product_id, pr.name AS product_name,
         sum(f.total_price) AS r, sum(f.sale_quantity) AS u
  FROM wh_sales_fact f JOIN wh_product pr ON pr.id = f.product_id
  GROUP BY pr.category, pr.id, pr.name
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY r DESC, u DESC, product_id) AS rank FROM p
)
SELECT product_category, CAST(rank AS INTEGER) AS rank, product_id, product_name,
       CAST(r AS DECIMAL(18,2)) AS total_revenue, CAST(u AS BIGINT) AS total_units_sold
FROM ranked WHERE rank <= 3
