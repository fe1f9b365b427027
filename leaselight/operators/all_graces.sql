-- The grace instructions of all three kinds.
-- uses: payment_grace, monthly_grace, rolled_days
FROM payment_grace UNION ALL FROM monthly_grace UNION ALL FROM rolled_days
