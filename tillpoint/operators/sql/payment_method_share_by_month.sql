WITH s AS (
  SELECT *,
         lower(regexp_replace(payment_method, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS pm,
         total_price + addon_total AS total_spent,
         CAST(date_trunc('month', purchase_date) AS DATE) AS month,
         CAST(date_trunc('quarter', purchase_date) AS DATE) AS quarter
  FROM shop_orders
  WHERE order_status = 'Completed'
)
, m AS (SELECT month, pm AS payment_method, coalesce(sum(total_spent), 0) AS revenue FROM s WHERE pm IS NOT NULL GROUP BY month, pm)
SELECT month, payment_method, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0 THEN revenue / sum(revenue) OVER (PARTITION BY month) END AS share
FROM m
