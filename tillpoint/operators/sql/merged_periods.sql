WITH v AS (
  SELECT
    CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
    CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e
  FROM date_periods
), far AS (
  SELECT s, e, max(e) OVER (ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM v WHERE s <= e
), runs AS (
  SELECT *, count(*) FILTER (WHERE reached IS NULL OR s > reached + 1) OVER (ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS run FROM far
)
SELECT min(s) AS start_day, max(e) AS end_day, CAST(max(e) - min(s) + 1 AS BIGINT) AS days, count(*) AS periods FROM runs GROUP BY run
