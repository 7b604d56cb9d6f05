-- Customer rows per country.
SELECT CURRENT_DATE AS as_of_date, country AS customer_country, count(*) AS customers_count
FROM wh_customer
GROUP BY country
