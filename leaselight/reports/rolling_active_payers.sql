-- Distinct payers over each day and the 29 before it.
-- uses: leases, counted_payments
SELECT product_code, calendar_day, count(DISTINCT customer_id) AS active_payers
FROM (
    SELECT product_code, customer_id, paid_at::DATE + unnest(range(30))::INT AS calendar_day
    FROM counted_payments JOIN leases USING (customer_id)
    WHERE amount > 0
)
WHERE calendar_day <= DATE '2026-05-04'
GROUP BY ALL
