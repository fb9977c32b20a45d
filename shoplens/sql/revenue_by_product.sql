SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT order_id) AS orders
FROM sales_fact GROUP BY product_id
