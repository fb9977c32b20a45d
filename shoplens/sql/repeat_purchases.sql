SELECT customer_id, product_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units
FROM sales_fact GROUP BY customer_id, product_id HAVING count(DISTINCT order_id) >= 2
