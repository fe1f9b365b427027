-- The ledger built from all payments at once, with the last load to touch each row.
-- uses: distinct_payments
WITH hours AS (
    SELECT customer_id, date_trunc('hour', paid_at) AS payment_hour,
           sum(amount)::DECIMAL(18, 2) AS hour_amount, count(*) AS payment_count,
           max(CASE WHEN received_at < DATE '2026-04-01' THEN 1
                    WHEN received_at < DATE '2026-05-01' THEN 2 ELSE 3 END) AS load_number
    FROM distinct_payments
    WHERE customer_id IS NOT NULL AND paid_at IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (load_number), (sum(hour_amount) OVER history)::DECIMAL(18, 2) AS cumulative_paid,
       max(load_number) OVER history AS last_load
FROM hours
WINDOW history AS (PARTITION BY customer_id ORDER BY payment_hour)
