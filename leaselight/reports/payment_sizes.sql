-- Each positive payment of a lease, of which the percentiles are taken.
-- uses: leases, counted_payments
SELECT product_code, payment_month, amount, amount < monthly_emi AS is_part_payment
FROM counted_payments JOIN leases USING (customer_id)
WHERE amount > 0
