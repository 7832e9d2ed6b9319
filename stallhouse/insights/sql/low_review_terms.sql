WITH worded AS (
    SELECT review_score <= 2 AS low,
           list_distinct(list_concat(regexp_extract_all(lower(review_comment_title), '\pL+'),
                                     regexp_extract_all(lower(review_comment_message), '\pL+'))) AS terms
    FROM (SELECT DISTINCT * FROM stg_reviews)
    WHERE review_score IS NOT NULL AND len(terms) > 0
)
SELECT term, count(*) AS reviews, count(*) FILTER (low) AS low_reviews, low_reviews / reviews AS low_share,
       low_share / (SELECT nullif(avg(low::DOUBLE), 0) FROM worded) AS lift
FROM (SELECT low, unnest(terms) AS term FROM worded)
GROUP BY term
HAVING reviews >= 5
