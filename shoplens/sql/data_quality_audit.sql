SELECT 'clean_customers' AS dataset, 'null_registration_date' AS check_name,
       count(*) FILTER (WHERE registration_date IS NULL) AS violations FROM clean_customers
UNION ALL SELECT 'clean_orders', 'negative_total_amount', count(*) FILTER (WHERE total_amount < 0) FROM clean_orders
UNION ALL SELECT 'clean_order_items', 'null_order_id', count(*) - count(order_id) FROM clean_order_items
UNION ALL SELECT 'clean_order_items', 'null_product_id', count(*) - count(product_id) FROM clean_order_items
UNION ALL SELECT 'clean_order_items', 'null_quantity', count(*) - count(quantity) FROM clean_order_items
UNION ALL SELECT 'clean_order_items', 'null_unit_price', count(*) - count(unit_price) FROM clean_order_items
UNION ALL SELECT 'clean_order_items', 'null_subtotal', count(*) - count(subtotal) FROM clean_order_items
UNION ALL SELECT 'clean_products', 'null_product_id', count(*) - count(product_id) FROM clean_products
UNION ALL SELECT 'clean_products', 'null_product_name', count(*) - count(product_name) FROM clean_products
UNION ALL SELECT 'clean_products', 'null_price', count(*) - count(price) FROM clean_products
UNION ALL SELECT 'sales_fact', 'row_count', count(*) FROM sales_fact
