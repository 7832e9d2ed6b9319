WITH entered AS (
    SELECT queue_date, 'entered' AS cohort, seller_id FROM weekly_at_risk_queue WHERE is_new
), members AS (
    SELECT * FROM entered
    UNION ALL
    SELECT queue_date, 'comparison', seller_id
    FROM weekly_windows AS candidate
    WHERE order_count >= 5 AND queue_date IN (SELECT queue_date FROM entered)
      AND NOT EXISTS (SELECT 1 FROM weekly_at_risk_queue
                      WHERE seller_id = candidate.seller_id AND queue_date <= candidate.queue_date)
), pooled AS (
    SELECT *, order_date >= queue_date - horizon_days AND order_date < queue_date AS earlier,
           order_date >= queue_date AND order_date < queue_date + horizon_days AS later
    FROM (SELECT *, unnest([30, 60]) AS horizon_days FROM members) JOIN partner_order_performance USING (seller_id)
)
SELECT queue_date, cohort, horizon_days, count(DISTINCT seller_id) AS sellers,
       count(*) FILTER (earlier) AS orders_before, count(*) FILTER (later) AS orders_after,
       avg(ifnull(is_late, 0)::DOUBLE) FILTER (earlier AND is_delivered = 1) AS late_rate_before,
       avg(ifnull(is_late, 0)::DOUBLE) FILTER (later AND is_delivered = 1) AS late_rate_after,
       avg((review_score <= 2)::DOUBLE) FILTER (earlier) AS low_review_rate_before,
       avg((review_score <= 2)::DOUBLE) FILTER (later) AS low_review_rate_after
FROM pooled
GROUP BY ALL
