SELECT 'raw_customers' AS table_name, column_name, nulls FROM (
  UNPIVOT (SELECT count(*) - count(customer_id) AS customer_id, count(*) - count(first_name) AS first_name,
                  count(*) - count(last_name) AS last_name, count(*) - count(email) AS email,
                  count(*) - count(country) AS country, count(*) - count(registration_date) AS registration_date
           FROM raw_customers) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'raw_orders', column_name, nulls FROM (
  UNPIVOT (SELECT count(*) - count(order_id) AS order_id, count(*) - count(customer_id) AS customer_id,
                  count(*) - count(order_date) AS order_date, count(*) - count(status) AS status,
                  count(*) - count(total_amount) AS total_amount
           FROM raw_orders) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'raw_order_items', column_name, nulls FROM (
  UNPIVOT (SELECT count(*) - count(order_id) AS order_id, count(*) - count(product_id) AS product_id,
                  count(*) - count(quantity) AS quantity, count(*) - count(unit_price) AS unit_price
           FROM raw_order_items) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'raw_products', column_name, nulls FROM (
  UNPIVOT (SELECT count(*) - count(product_id) AS product_id, count(*) - count(product_name) AS product_name,
                  count(*) - count(price) AS price
           FROM raw_products) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'loaded_edges', column_name, nulls FROM (
  UNPIVOT (SELECT count(*) - count(customer_id) AS customer_id, count(*) - count(product_id) AS product_id
           FROM loaded_edges) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
