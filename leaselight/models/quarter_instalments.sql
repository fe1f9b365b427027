-- Instalments paid from November 2025 through January 2026, held within 0 to 6.
-- uses: leases, counted_payments
SELECT customer_id, least(greatest(sum(amount) / monthly_emi, 0), 6)::DOUBLE AS actual_instalments
FROM leases
LEFT JOIN (
    FROM counted_payments WHERE payment_month BETWEEN DATE '2025-11-01' AND DATE '2026-01-01'
) USING (customer_id)
WHERE registration_date < DATE '2025-11-01' AND monthly_emi > 0
GROUP BY customer_id, monthly_emi
