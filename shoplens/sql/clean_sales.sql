-- Clean customers: spaces trimmed, country words capitalised, email lower-cased,
-- registration date read by the first strict format; one row per customer_id,
-- the survivor being the smallest cleaned row (nulls first).
customers_trimmed AS (
  SELECT customer_id,
         trim(first_name, ' ') AS first_name,
         trim(last_name, ' ') AS last_name,
         lower(trim(email, ' ')) AS email,
         array_to_string(list_transform(string_split(lower(trim(country, ' ')), ' '),
                         lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS country,
         trim(registration_date, ' ') AS d
  FROM raw_customers WHERE customer_id IS NOT NULL
),
customers_parsed AS (
  SELECT customer_id, first_name, last_name, email, country,
         CAST(COALESCE(
           CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(d, '%d/%m/%Y') END,
           CASE WHEN regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(d, '%m-%d-%Y') END,
           CASE WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(d, '%Y/%m/%d') END,
           CASE WHEN regexp_full_match(d, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(d, '%d.%m.%Y') END
         ) AS DATE) AS registration_date
  FROM customers_trimmed
),
clean_customers AS (
  SELECT customer_id, first_name, last_name, email, country, registration_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
      first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, email ASC NULLS FIRST,
      country ASC NULLS FIRST, registration_date ASC NULLS FIRST) AS rn
    FROM customers_parsed) WHERE rn = 1
),
-- Clean orders: rows without a customer dropped, status trimmed and lower-cased,
-- order time read after capital T becomes a space; one row per order_id
-- (null ids one key), the survivor being the smallest cleaned row.
orders_parsed AS (
  SELECT order_id, customer_id, lower(trim(status, ' ')) AS status, total_amount,
         COALESCE(
           CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%m-%d-%Y %H:%M:%S') END,
           CASE WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%d/%m/%Y %H:%M') END,
           CASE WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%Y/%m/%d %H:%M:%S') END
         ) AS order_date
  FROM (SELECT *, replace(trim(order_date, ' '), 'T', ' ') AS t FROM raw_orders WHERE customer_id IS NOT NULL)
),
clean_orders AS (
  SELECT order_id, customer_id, status, total_amount, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      customer_id ASC NULLS FIRST, status ASC NULLS FIRST, total_amount ASC NULLS FIRST,
      order_date ASC NULLS FIRST) AS rn
    FROM orders_parsed) WHERE rn = 1
),
-- Clean lines and products: positive quantity and price; names trimmed.
clean_order_items AS (
  SELECT order_id, product_id, quantity, unit_price,
         CAST(quantity * unit_price AS DECIMAL(38,2)) AS subtotal
  FROM raw_order_items WHERE quantity > 0 AND unit_price > 0
),
clean_products AS (
  SELECT product_id, trim(product_name, ' ') AS product_name, price
  FROM raw_products WHERE price > 0
),
-- Sales rows: inner joins of orders, customers, lines and products.
sales_fact AS (
  SELECT o.order_id, o.customer_id, i.product_id, o.status, o.total_amount, o.order_date,
         c.first_name, c.last_name, c.email, c.country, c.registration_date,
         i.quantity, i.unit_price, i.subtotal, p.product_name, p.price,
         CAST(i.quantity * i.unit_price AS DECIMAL(38,2)) AS revenue
  FROM clean_orders o
  JOIN clean_customers c ON o.customer_id = c.customer_id
  JOIN clean_order_items i ON i.order_id = o.order_id
  JOIN clean_products p ON p.product_id = i.product_id
),
-- Order documents without their item arrays: one row per order with lines.
order_documents AS (
  SELECT order_id, order_date, status, customer_id, first_name, last_name, email, country,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue, count(*) AS item_count
  FROM sales_fact
  GROUP BY order_id, order_date, status, customer_id, first_name, last_name, email, country
),
-- Purchase graph: distinct customer-product pairs of the sales rows.
purchase_edges AS (
  SELECT DISTINCT customer_id, product_id FROM sales_fact
),
