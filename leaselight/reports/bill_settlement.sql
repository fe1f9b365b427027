-- The first hour whose total reaches each bill.
-- uses: charges, cumulative_payments
SELECT c.customer_id, billing_month, charge, due_date, min(payment_hour) AS settled_hour,
       greatest(coalesce(settled_hour::DATE, DATE '2026-05-05') - due_date, 0)::INT AS days_late
FROM charges c
LEFT JOIN cumulative_payments p
    ON p.customer_id = c.customer_id AND cumulative_paid_so_far >= charged_so_far
GROUP BY c.customer_id, billing_month, charge, due_date
