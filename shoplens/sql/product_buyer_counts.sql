SELECT product_id AS product, count(*) AS purchases FROM purchase_edges GROUP BY product_id
