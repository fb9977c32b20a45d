SELECT customer_id, product_id FROM purchase_edges
