-- The calendar with each month's payments.
-- uses: billable_days, counted_payments
SELECT c.*, coalesce(sum(p.amount), 0)::DECIMAL(18, 2) AS month_paid,
       min(p.paid_at)::DATE AS first_payment_date
FROM billable_days c
LEFT JOIN counted_payments p ON p.customer_id = c.customer_id AND p.payment_month = c.billing_month
GROUP BY ALL
