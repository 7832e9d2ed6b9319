SELECT count(*) FILTER (review_creation_at < order_date::TIMESTAMP) AS anomaly_count, 74::BIGINT AS baseline,
       if(anomaly_count > baseline, 'fail', 'pass') AS status
FROM fact_reviews
