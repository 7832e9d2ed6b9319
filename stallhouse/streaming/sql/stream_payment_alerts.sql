SELECT order_id, payment_sequential, 'negative_value' AS alert FROM stg_payments WHERE payment_value < 0
UNION
SELECT order_id, payment_sequential, 'missing_value' FROM stg_payments WHERE payment_value IS NULL
UNION
SELECT order_id, payment_sequential, 'missing_key' FROM stg_payments WHERE payment_sequential IS NULL
UNION
SELECT order_id, payment_sequential, 'repeated_key'
FROM stg_payments WHERE payment_sequential IS NOT NULL GROUP BY ALL HAVING count(*) > 1
