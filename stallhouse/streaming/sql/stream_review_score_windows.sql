WITH answers AS (
    SELECT DISTINCT review_id, order_id, review_score, review_answered_at
    FROM stg_reviews
    WHERE review_score IS NOT NULL AND review_answered_at IS NOT NULL
), windowed AS (
    SELECT *, review_answered_at::DATE - unnest(range(28))::INTEGER AS window_start FROM answers
)
SELECT seller_id, window_start, count(*) AS reviews, count(*) FILTER (review_score <= 2) AS low_reviews,
       avg(review_score::DOUBLE) AS average_review_score
FROM windowed JOIN (SELECT DISTINCT order_id, seller_id FROM stg_order_items) USING (order_id)
WHERE isodow(window_start) = 1 AND seller_id IS NOT NULL
GROUP BY ALL
HAVING reviews >= 5
