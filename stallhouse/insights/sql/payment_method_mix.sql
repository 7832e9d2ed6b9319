WITH split AS (SELECT order_id FROM fact_payments GROUP BY ALL HAVING count(DISTINCT payment_sequential) > 1)
SELECT date_trunc('month', order_date)::DATE AS order_month, payment_type, count(*) AS payments,
       count(DISTINCT paid.order_id) AS order_count, count(DISTINCT split.order_id) AS split_orders,
       sum(payment_value)::DECIMAL(20, 2) AS payment_value,
       sum(payment_value)::DOUBLE / nullif(sum(sum(payment_value)) OVER (PARTITION BY order_month), 0)::DOUBLE
           AS value_share,
       avg(payment_installments::DOUBLE) AS average_installments
FROM fact_payments AS paid LEFT JOIN split USING (order_id)
GROUP BY order_month, payment_type
