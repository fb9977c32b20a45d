SELECT a.product_id AS product1, b.product_id AS product2, count(*) AS frequency
FROM sales_fact a JOIN sales_fact b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY 1, 2
