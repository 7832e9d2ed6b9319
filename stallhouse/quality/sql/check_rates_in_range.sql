WITH rates AS (
    SELECT rate_name, rate
    FROM partner_monthly_performance
    UNPIVOT INCLUDE NULLS (rate FOR rate_name IN (cancellation_rate, late_delivery_rate, review_coverage_rate,
        low_review_rate))
)
SELECT names.rate_name, count(rate) AS rows_checked, count(rates.rate_name) - count(rate) AS null_rows,
       min(rate) AS lowest, max(rate) AS highest, count(*) FILTER (rate < 0 OR rate > 1) AS failures
FROM unnest(['cancellation_rate', 'late_delivery_rate', 'review_coverage_rate', 'low_review_rate']) AS names(rate_name)
LEFT JOIN rates USING (rate_name)
GROUP BY names.rate_name
