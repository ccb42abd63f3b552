WITH s AS (
  SELECT *,
         lower(regexp_replace(payment_method, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS pm,
         total_price + addon_total AS total_spent,
         CAST(date_trunc('month', purchase_date) AS DATE) AS month,
         CAST(date_trunc('quarter', purchase_date) AS DATE) AS quarter
  FROM shop_orders
  WHERE order_status = 'Completed'
)
, c AS (SELECT customer_id, coalesce(sum(addon_total), 0) AS v FROM s GROUP BY customer_id)
SELECT count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM c
