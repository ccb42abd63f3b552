WITH p AS (SELECT * FROM site_purchases WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (
  SELECT * FROM site_visits WHERE user_id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY visit_id DESC) = 1
)
SELECT p.purchase_id, p.user_id, p.category, p.ts AS purchased_at, v.visit_id, v.ts AS visited_at, v.source
FROM p ASOF LEFT JOIN v ON p.user_id = v.user_id AND p.ts >= v.ts
