WITH bills AS (
    SELECT order_id, ifnull(sum(price), 0) + ifnull(sum(freight_value), 0) AS bill FROM stg_order_items GROUP BY ALL
), receipts AS (
    SELECT order_id, count(*) AS payments, sum(payment_value) AS amount,
           sum(payment_value) FILTER (payment_type = 'voucher') AS vouchers
    FROM stg_payments GROUP BY ALL
)
SELECT * FROM (
    SELECT order_id, order_id IN (SELECT order_id FROM stg_orders) AS order_known,
           ifnull(bill, 0)::DECIMAL(20, 2) AS billed, ifnull(amount, 0)::DECIMAL(20, 2) AS paid,
           ifnull(vouchers, 0)::DECIMAL(20, 2) AS voucher_value, ifnull(payments, 0) AS payment_count,
           (paid - billed)::DECIMAL(20, 2) AS difference,
           CASE WHEN bill IS NULL THEN 'no_items' WHEN payments IS NULL THEN 'no_payments'
                WHEN abs(difference) > 0.01 THEN if(difference > 0, 'overpaid', 'underpaid') END AS finding
    FROM bills FULL JOIN receipts USING (order_id)
)
WHERE finding IS NOT NULL
