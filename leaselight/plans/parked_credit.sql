-- The credit held after each payment hour.
-- uses: payment_coverage
SELECT customer_id, payment_hour, parked_credit FROM payment_coverage
