-- The payments that the run sees.
-- uses: counted_payments
SELECT payment_id, customer_id, paid_at, amount FROM counted_payments
