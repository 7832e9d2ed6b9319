-- One person and state per customer id.
SELECT customer_id, min(customer_unique_id) AS customer_unique_id, min(customer_state) AS customer_state
FROM dim_customers
GROUP BY ALL
