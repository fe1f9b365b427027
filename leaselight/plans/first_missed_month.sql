-- The earliest month with dues, for leases that are not paid off.
-- uses: outstanding_dues, leases
SELECT customer_id, min(billing_month) AS first_missed_month,
       (DATE '2026-05-05' - min(billing_month) + 1)::INT AS days_overdue
FROM outstanding_dues JOIN leases USING (customer_id)
WHERE outstanding_dues > 0 AND billing_month <= DATE '2026-05-01' AND paid_to_date < unlock_price
GROUP BY customer_id
