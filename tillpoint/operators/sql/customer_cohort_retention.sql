WITH months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month
    FROM shop_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND purchase_date IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS n FROM cohorts GROUP BY cohort_month
)
SELECT
    cohort_month,
    CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
    count(*) AS customers,
    CAST(count(*) AS DOUBLE) / any_value(n) AS retention
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
