WITH c AS (
  SELECT customer_id, coalesce(sum(total_price + addon_total), 0) AS revenue
  FROM shop_orders WHERE order_status = 'Completed' GROUP BY customer_id
), e AS (SELECT quantile_cont(revenue, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) AS edges FROM c),
g AS (SELECT revenue, greatest(1, len(list_filter(edges, lambda x: x < revenue))) AS decile FROM c, e)
SELECT CAST(k AS INTEGER) AS decile, edges[k] AS lo, edges[k + 1] AS hi, count(revenue) AS customers, coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(revenue), 0) / (SELECT sum(revenue) FROM c) AS revenue_share
FROM e, range(1, 11) r(k) LEFT JOIN g ON g.decile = k GROUP BY k, edges
