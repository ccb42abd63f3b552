SELECT row_id, date,
  CAST(CASE
    WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(date, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(date, '%Y-%m-%d %H:%M')
    WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(date, '%d/%m/%Y %H:%M')
    WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(date, '%d/%m/%Y %H:%M:%S')
  END AS TIMESTAMP) AS ts,
  CAST(CASE
    WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 1
    WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}') AND try_strptime(date, '%Y-%m-%d %H:%M') IS NOT NULL THEN 2
    WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') AND try_strptime(date, '%d/%m/%Y %H:%M') IS NOT NULL THEN 3
    WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND try_strptime(date, '%d/%m/%Y %H:%M:%S') IS NOT NULL THEN 4
  END AS INTEGER) AS matched_format
FROM transaction_feed
