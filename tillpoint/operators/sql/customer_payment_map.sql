WITH s AS (
  SELECT *,
         lower(regexp_replace(payment_method, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS pm,
         total_price + addon_total AS total_spent,
         CAST(date_trunc('month', purchase_date) AS DATE) AS month,
         CAST(date_trunc('quarter', purchase_date) AS DATE) AS quarter
  FROM shop_orders
  WHERE order_status = 'Completed'
)
, cm AS (SELECT customer_id, pm, coalesce(sum(total_price), 0) AS tp FROM s GROUP BY customer_id, pm)
SELECT customer_id, map_from_entries(coalesce(list({'k': pm, 'v': tp} ORDER BY pm) FILTER (WHERE pm IS NOT NULL), [])) AS spend_by_payment
FROM cm GROUP BY customer_id
