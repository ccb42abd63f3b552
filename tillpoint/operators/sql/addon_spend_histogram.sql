WITH s AS (
  SELECT *,
         lower(regexp_replace(payment_method, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS pm,
         total_price + addon_total AS total_spent,
         CAST(date_trunc('month', purchase_date) AS DATE) AS month,
         CAST(date_trunc('quarter', purchase_date) AS DATE) AS quarter
  FROM shop_orders
  WHERE order_status = 'Completed'
)
, c AS (SELECT coalesce(sum(addon_total), 0) AS v FROM s GROUP BY customer_id),
 p AS (SELECT v FROM c WHERE v > 0),
 st AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo0,
               CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi0 FROM p),
 b AS (SELECT CAST(k AS INTEGER) AS bin, lo0 + (k - 1) * ((hi0 - lo0) / 50) AS lo, lo0 + k * ((hi0 - lo0) / 50) AS hi
       FROM st, range(1, 51) t(k) WHERE lo0 IS NOT NULL)
SELECT bin, lo, hi, (SELECT count(*) FROM p WHERE p.v >= b.lo AND (p.v < b.hi OR b.bin = 50)) AS n FROM b
