SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(DISTINCT customer_id) AS customers
FROM order_documents GROUP BY 1, 2
