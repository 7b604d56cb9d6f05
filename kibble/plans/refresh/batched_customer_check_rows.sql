-- Customers with at least one sale, and the 5,000-row batches needed to insert them.
SELECT CAST(count(DISTINCT f.customer_id) AS BIGINT) AS rows_written,
       CAST(ceil(count(DISTINCT f.customer_id) / 5000.0) AS BIGINT) AS batches
FROM wh_sales_fact f JOIN wh_customer c ON c.id = f.customer_id
