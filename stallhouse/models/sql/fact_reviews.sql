SELECT review_key, review_id, order_id, customer_id, order_date, COLUMNS('^review_(score|comment_.*|.*_at)$')
FROM stg_reviews JOIN order_outcomes USING (order_id)
