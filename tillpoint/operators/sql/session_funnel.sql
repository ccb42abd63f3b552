WITH v AS (
  SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, visit_id) AS before
  FROM site_visits WHERE user_id IS NOT NULL AND ts IS NOT NULL
), n AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR ts - before > INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_id ORDER BY ts, visit_id ROWS UNBOUNDED PRECEDING) AS session
  FROM v
), s AS (
  SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS visits,
         list(source ORDER BY ts, visit_id)[1] AS source
  FROM n GROUP BY user_id, session
), p AS (
  SELECT * FROM site_purchases WHERE user_id IS NOT NULL AND ts IS NOT NULL AND category IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY purchase_id DESC) = 1
)
SELECT s.user_id, s.session_start, s.session_end, s.visits, s.source, p.category, p.ts AS purchased_at
FROM s ASOF LEFT JOIN p ON s.user_id = p.user_id AND s.session_start > p.ts
