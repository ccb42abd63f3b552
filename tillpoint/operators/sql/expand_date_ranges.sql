WITH v AS (
  SELECT period_id,
    CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
    CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e
  FROM date_periods
), ok AS (SELECT * FROM v WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e),
days AS (SELECT period_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM ok)
SELECT period_id, day FROM days
