SELECT d.customer_id, d.orders, d.total_spent, d.first_order, d.last_order, p.distinct_products
FROM (SELECT customer_id, count(*) AS orders, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_spent,
             min(order_date) AS first_order, max(order_date) AS last_order
      FROM order_documents GROUP BY customer_id) d
JOIN (SELECT customer_id, count(DISTINCT product_id) AS distinct_products FROM sales_fact GROUP BY customer_id) p
  ON d.customer_id = p.customer_id
