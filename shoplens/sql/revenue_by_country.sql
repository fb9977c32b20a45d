SELECT country, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS orders,
       count(DISTINCT customer_id) AS customers
FROM order_documents GROUP BY country
