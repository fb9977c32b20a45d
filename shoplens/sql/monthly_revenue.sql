SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue
FROM order_documents GROUP BY 1, 2 ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST
