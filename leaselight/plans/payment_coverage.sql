-- Months covered around each payment hour, and the credit left.
-- uses: lease_hours
SELECT customer_id, payment_hour, total AS cumulative_paid,
       cover_before AS months_covered_before, cover_after AS months_covered_after,
       greatest(if(cover_after = 0, total, total - first_charge - (cover_after - 1) * monthly_emi),
                0)::DECIMAL(18, 2) AS parked_credit
FROM lease_hours
