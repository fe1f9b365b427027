-- The complete payments made before the run.
-- uses: distinct_payments
SELECT *, date_trunc('hour', paid_at) AS payment_hour,
       date_trunc('month', paid_at)::DATE AS payment_month
FROM distinct_payments
WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND paid_at < TIMESTAMP '2026-05-05'
