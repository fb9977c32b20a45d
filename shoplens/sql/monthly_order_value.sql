SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS orders, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(total_revenue) AS DOUBLE) / count(*) AS average_order_value
FROM order_documents GROUP BY 1, 2
