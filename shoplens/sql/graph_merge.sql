SELECT customer_id, product_id FROM purchase_edges
UNION
SELECT customer_id, product_id FROM loaded_edges
