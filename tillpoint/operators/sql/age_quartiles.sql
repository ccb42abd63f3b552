WITH s AS (
  SELECT *,
         lower(regexp_replace(payment_method, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS pm,
         total_price + addon_total AS total_spent,
         CAST(date_trunc('month', purchase_date) AS DATE) AS month,
         CAST(date_trunc('quarter', purchase_date) AS DATE) AS quarter
  FROM shop_orders
  WHERE order_status = 'Completed'
)
, e AS (SELECT quantile_cont(age, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM s WHERE age IS NOT NULL)
SELECT age, CAST(1 + (age > q[2])::INT + (age > q[3])::INT + (age > q[4])::INT AS INTEGER) AS age_quartile, count(*) AS orders
FROM s, e WHERE age IS NOT NULL GROUP BY age, q
