SELECT raw_value, count(*) AS row_count FROM (
  SELECT trim(order_date, ' ') AS raw_value, replace(trim(order_date, ' '), 'T', ' ') AS t
  FROM raw_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
WHERE NOT (
     (regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  OR (regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(t, '%m-%d-%Y %H:%M:%S') IS NOT NULL)
  OR (regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') AND try_strptime(t, '%d/%m/%Y %H:%M') IS NOT NULL)
  OR (regexp_full_match(t, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(t, '%Y/%m/%d %H:%M:%S') IS NOT NULL))
GROUP BY raw_value
