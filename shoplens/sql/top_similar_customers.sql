SELECT a.customer_id AS customer1, b.customer_id AS customer2, count(*) AS common_products
FROM purchase_edges a JOIN purchase_edges b ON a.product_id = b.product_id AND a.customer_id <> b.customer_id
GROUP BY 1, 2 ORDER BY common_products DESC, customer1 ASC, customer2 ASC LIMIT 10
