WITH s AS (
  SELECT *,
         lower(regexp_replace(payment_method, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS pm,
         total_price + addon_total AS total_spent,
         CAST(date_trunc('month', purchase_date) AS DATE) AS month,
         CAST(date_trunc('quarter', purchase_date) AS DATE) AS quarter
  FROM shop_orders
  WHERE order_status = 'Completed'
)
, e AS (SELECT quantile_cont(age, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM s WHERE age IS NOT NULL),
 g AS (SELECT DISTINCT gender FROM s WHERE gender IS NOT NULL),
 grid AS (SELECT k AS age_quartile, gender FROM g, range(1, 5) t(k)),
 sq AS (SELECT CAST(1 + (age > q[2])::INT + (age > q[3])::INT + (age > q[4])::INT AS INTEGER) AS age_quartile, gender, total_spent, addon_total
        FROM s, e WHERE age IS NOT NULL AND gender IS NOT NULL)
SELECT CAST(grid.age_quartile AS INTEGER) AS age_quartile, grid.gender, coalesce(sum(addon_total), 0) AS addon_spend
FROM grid LEFT JOIN sq ON grid.age_quartile = sq.age_quartile AND grid.gender = sq.gender
GROUP BY grid.age_quartile, grid.gender
