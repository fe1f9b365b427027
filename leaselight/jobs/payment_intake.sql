-- Every payment's copies and status.
SELECT *,
       CASE WHEN customer_id IS NULL THEN 'NO_CUSTOMER'
            WHEN paid_at IS NULL THEN 'NO_TIME'
            WHEN amount IS NULL THEN 'NO_AMOUNT'
            WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'UNKNOWN_CUSTOMER'
            WHEN paid_at >= TIMESTAMP '2026-05-05' THEN 'AFTER_RUN'
            ELSE 'ACCEPTED' END AS status
FROM (
    SELECT payment_id, customer_id, paid_at, amount, count(*) AS copies FROM payments GROUP BY ALL
)
