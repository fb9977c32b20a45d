SELECT a.product_id AS product1, b.product_id AS product2, count(*) AS frequency
FROM purchase_edges a JOIN purchase_edges b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
GROUP BY 1, 2 ORDER BY frequency DESC, product1 ASC, product2 ASC LIMIT 10
