SELECT 'raw_customers' AS table_name, customer_id AS key_value, count(*) AS copies,
       count(DISTINCT (customer_id, first_name, last_name, email, country, registration_date)) AS versions
FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'raw_orders', order_id, count(*),
       count(DISTINCT (order_id, customer_id, order_date, status, total_amount))
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
UNION ALL
SELECT 'raw_products', product_id, count(*), count(DISTINCT (product_id, product_name, price))
FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
