, measures AS (
  SELECT customer_id, max(order_date) AS latest, count(*) AS orders, sum(total_revenue) AS spent
  FROM order_documents GROUP BY customer_id)
SELECT customer_id,
       CAST(1 + 5 * (rank() OVER (ORDER BY latest NULLS FIRST) - 1) // count(*) OVER () AS INT) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INT) AS monetary
FROM measures
