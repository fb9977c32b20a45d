SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, status,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS orders
FROM order_documents GROUP BY 1, 2, 3
