SELECT lower(trim(status, ' ')) AS status, count(DISTINCT status) AS raw_spellings,
       count(*) AS row_count
FROM raw_orders GROUP BY 1
