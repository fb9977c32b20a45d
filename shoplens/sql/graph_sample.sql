SELECT customer_id, 'BOUGHT' AS relationship, product_id FROM purchase_edges
ORDER BY customer_id, product_id LIMIT 50
