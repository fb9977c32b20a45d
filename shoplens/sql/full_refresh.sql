SELECT 'clean_customers' AS dataset, count(*) AS row_count FROM clean_customers
UNION ALL SELECT 'clean_orders', count(*) FROM clean_orders
UNION ALL SELECT 'clean_order_items', count(*) FROM clean_order_items
UNION ALL SELECT 'clean_products', count(*) FROM clean_products
UNION ALL SELECT 'order_documents', count(*) FROM order_documents
UNION ALL SELECT 'purchase_edges', count(*) FROM purchase_edges
