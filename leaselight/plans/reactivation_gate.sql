-- Payments against arrears, and what they fell short by.
-- uses: lease_hours
SELECT customer_id, payment_hour,
       (date_diff('month', first_month, payment_hour) + 1)::INT AS months_billed,
       coalesce(total >= unlock_price OR cover_after >= months_billed, false) AS activates,
       if(activates, 0, least(first_charge + monthly_emi * (months_billed - 1), unlock_price)
                        - total)::DECIMAL(18, 2) AS shortfall
FROM lease_hours
WHERE hour_amount > 0 AND date_diff('month', first_month, payment_hour) > cover_before
