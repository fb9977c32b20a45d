SELECT 'raw_customers' AS table_name, CASE
    WHEN d IS NULL THEN 'null'
    WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
    WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(d, '%d/%m/%Y') IS NOT NULL THEN 'dd/MM/yyyy'
    WHEN regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND try_strptime(d, '%m-%d-%Y') IS NOT NULL THEN 'MM-dd-yyyy'
    WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND try_strptime(d, '%Y/%m/%d') IS NOT NULL THEN 'yyyy/MM/dd'
    WHEN regexp_full_match(d, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') AND try_strptime(d, '%d.%m.%Y') IS NOT NULL THEN 'dd.MM.yyyy'
    ELSE 'unparsed' END AS date_format, count(*) AS row_count
FROM customers_trimmed GROUP BY 1, 2
UNION ALL
SELECT 'raw_orders', CASE
    WHEN t IS NULL THEN 'null'
    WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss'
    WHEN regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(t, '%m-%d-%Y %H:%M:%S') IS NOT NULL THEN 'MM-dd-yyyy HH:mm:ss'
    WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') AND try_strptime(t, '%d/%m/%Y %H:%M') IS NOT NULL THEN 'dd/MM/yyyy HH:mm'
    WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(t, '%Y/%m/%d %H:%M:%S') IS NOT NULL THEN 'yyyy/MM/dd HH:mm:ss'
    ELSE 'unparsed' END, count(*)
FROM (SELECT replace(trim(order_date, ' '), 'T', ' ') AS t FROM raw_orders WHERE customer_id IS NOT NULL)
GROUP BY 1, 2
