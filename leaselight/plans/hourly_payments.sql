-- Payments by account and clock hour.
-- uses: counted_payments
SELECT customer_id, payment_hour, sum(amount)::DECIMAL(18, 2) AS hour_amount,
       count(*) AS payment_count, max(paid_at) AS last_paid_at
FROM counted_payments
GROUP BY ALL
