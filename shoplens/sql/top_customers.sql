SELECT customer_id, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_spent, min(first_name) AS name
FROM order_documents GROUP BY customer_id
ORDER BY total_spent DESC, customer_id ASC LIMIT 5
