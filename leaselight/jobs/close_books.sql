-- Each account's totals over the payments made before March 2026.
-- uses: counted_payments
WITH totals AS (
    SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY payment_hour) AS total
    FROM counted_payments
    WHERE paid_at < TIMESTAMP '2026-03-01'
)
SELECT customer_id, sum(amount)::DECIMAL(18, 2) AS net_paid,
       max(total)::DECIMAL(18, 2) AS peak_paid, max(paid_at) AS last_paid_at,
       max(received_at) AS last_received_at
FROM totals
GROUP BY customer_id
