-- The hourly ledger with running totals.
-- uses: hourly_payments
SELECT *,
       (sum(hour_amount) OVER history - hour_amount)::DECIMAL(18, 2) AS cumulative_paid_before,
       (sum(hour_amount) OVER history)::DECIMAL(18, 2) AS cumulative_paid_so_far
FROM hourly_payments
WINDOW history AS (PARTITION BY customer_id ORDER BY payment_hour)
