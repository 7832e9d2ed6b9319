SELECT * FROM fact_payments WHERE payment_value < 0
