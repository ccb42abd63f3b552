WITH s AS (
  SELECT *,
         lower(regexp_replace(payment_method, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS pm,
         total_price + addon_total AS total_spent,
         CAST(date_trunc('month', purchase_date) AS DATE) AS month,
         CAST(date_trunc('quarter', purchase_date) AS DATE) AS quarter
  FROM shop_orders
  WHERE order_status = 'Completed'
)
, items AS (SELECT unnest(string_split(addons_purchased, ',')) AS raw FROM s WHERE addons_purchased IS NOT NULL),
 a AS (SELECT regexp_replace(raw, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS addon FROM items)
SELECT addon, count(*) AS n FROM a WHERE addon <> '' GROUP BY addon
