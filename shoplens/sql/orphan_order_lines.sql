SELECT i.order_id, i.product_id, i.quantity, i.unit_price,
       CASE WHEN i.order_id IS NULL OR i.order_id NOT IN (
                 SELECT o.order_id FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
                 WHERE o.order_id IS NOT NULL)
            THEN 'no_order' ELSE 'no_product' END AS reason
FROM clean_order_items i
WHERE i.order_id IS NULL
   OR i.product_id IS NULL
   OR i.order_id NOT IN (SELECT o.order_id FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
                         WHERE o.order_id IS NOT NULL)
   OR i.product_id NOT IN (SELECT product_id FROM clean_products WHERE product_id IS NOT NULL)
