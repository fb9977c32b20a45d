SELECT d.order_id, o.total_amount, d.total_revenue,
       CAST(o.total_amount - d.total_revenue AS DECIMAL(38,2)) AS difference
FROM order_documents d JOIN clean_orders o ON o.order_id = d.order_id
WHERE o.total_amount IS NULL OR o.total_amount <> d.total_revenue
