SELECT DISTINCT 'Customer' AS label, customer_id AS id
FROM (SELECT customer_id FROM purchase_edges UNION ALL SELECT customer_id FROM loaded_edges)
UNION
SELECT DISTINCT 'Product' AS label, product_id AS id
FROM (SELECT product_id FROM purchase_edges UNION ALL SELECT product_id FROM loaded_edges)
