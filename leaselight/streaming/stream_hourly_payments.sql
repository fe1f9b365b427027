-- Hourly sums of the payments that landed within two hours.
-- uses: distinct_payments
SELECT customer_id, date_trunc('hour', paid_at) AS payment_hour,
       sum(amount)::DECIMAL(18, 2) AS hour_amount, count(*) AS payment_count,
       max(paid_at) AS last_paid_at
FROM distinct_payments
WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND received_at <= paid_at + INTERVAL 2 HOUR
GROUP BY ALL
