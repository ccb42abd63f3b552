WITH s AS (
  SELECT *,
         lower(regexp_replace(payment_method, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS pm,
         total_price + addon_total AS total_spent,
         CAST(date_trunc('month', purchase_date) AS DATE) AS month,
         CAST(date_trunc('quarter', purchase_date) AS DATE) AS quarter
  FROM shop_orders
  WHERE order_status = 'Completed'
)
, cm AS (SELECT customer_id, pm, count(*) AS n FROM s WHERE pm IS NOT NULL GROUP BY customer_id, pm)
SELECT customer_id, pm AS payment_method, n AS orders FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, pm) AS rk FROM cm) WHERE rk = 1
