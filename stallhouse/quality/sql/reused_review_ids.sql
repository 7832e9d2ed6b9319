SELECT review_id, count(DISTINCT order_id) AS order_count, count(*) AS row_count,
       count(DISTINCT order_id) FILTER (pair_rows > 1) AS repeated_pairs,
       min(review_score) AS lowest_score, max(review_score) AS highest_score
FROM (SELECT *, count(*) OVER (PARTITION BY review_id, order_id) AS pair_rows FROM stg_reviews)
GROUP BY review_id
HAVING order_count >= 2
