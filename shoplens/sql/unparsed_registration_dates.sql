SELECT d AS raw_value, count(*) AS row_count
FROM customers_trimmed c
WHERE d IS NOT NULL AND NOT (
     (regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL)
  OR (regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(d, '%d/%m/%Y') IS NOT NULL)
  OR (regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND try_strptime(d, '%m-%d-%Y') IS NOT NULL)
  OR (regexp_full_match(d, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND try_strptime(d, '%Y/%m/%d') IS NOT NULL)
  OR (regexp_full_match(d, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') AND try_strptime(d, '%d.%m.%Y') IS NOT NULL))
GROUP BY d
