-- Dense sequence number per sale in (date, keys, quantity, amount, id) order.
SELECT id, row_number() OVER (ORDER BY date, customer_id, seller_id, store_id, product_id,
                                       sale_quantity, total_price, id) AS seq
FROM wh_sales_fact
