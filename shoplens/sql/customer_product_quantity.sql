SELECT customer_id, product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM sales_fact GROUP BY customer_id, product_id
ORDER BY total_quantity DESC, customer_id ASC, product_id ASC LIMIT 10
