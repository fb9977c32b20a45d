SELECT product_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM sales_fact GROUP BY product_id ORDER BY revenue DESC, product_id ASC LIMIT 10
