SELECT count(*) AS returning_customers FROM (
  SELECT customer_id FROM order_documents GROUP BY customer_id HAVING count(*) > 1
) HAVING count(*) > 0
