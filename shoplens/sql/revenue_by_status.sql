SELECT status, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue, count(*) AS orders
FROM order_documents GROUP BY status
