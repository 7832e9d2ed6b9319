WITH bought AS (
    SELECT *, date_trunc('month', min(order_purchase_at) OVER (PARTITION BY customer_unique_id))::DATE AS cohort_month
    FROM order_summary
    WHERE is_cancelled = 0 AND customer_unique_id IS NOT NULL AND order_purchase_at IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM bought GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_purchase_at::DATE)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_unique_id) AS active_customers, active_customers / cohort_size AS retention_rate,
       count(*) AS order_count, sum(item_revenue)::DECIMAL(20, 2) AS item_revenue
FROM bought JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
