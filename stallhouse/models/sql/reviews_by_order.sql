SELECT order_id, sum(review_score) / nullif(count(review_score), 0) AS review_score FROM fact_reviews GROUP BY ALL
