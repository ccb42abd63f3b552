WITH c AS (
  SELECT user_id, ts, count(*) AS purchases, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS since
  FROM site_purchases WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, ts
), steps AS (
  SELECT c.user_id, c.ts, v.source, v.ts AS visited, v.visit_id,
         lag(v.source) OVER (PARTITION BY c.user_id, c.ts ORDER BY v.ts, v.visit_id) AS before
  FROM c JOIN site_visits v ON v.user_id = c.user_id AND v.ts <= c.ts AND (c.since IS NULL OR v.ts > c.since)
  WHERE v.source IS NOT NULL
), paths AS (
  SELECT user_id, ts, string_agg(source, ' > ' ORDER BY visited, visit_id) AS path
  FROM steps WHERE before IS DISTINCT FROM source GROUP BY user_id, ts
)
SELECT coalesce(path, '') AS path, count(*) AS checkouts, CAST(sum(purchases) AS BIGINT) AS purchases, count(DISTINCT user_id) AS buyers
FROM c LEFT JOIN paths USING (user_id, ts) GROUP BY 1
