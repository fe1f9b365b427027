-- Charges and payments in order, with the balance.
-- uses: leases, charges, counted_payments
WITH entries AS (
    SELECT customer_id, billing_month::TIMESTAMP AS entry_time, 'CHARGE' AS entry_type,
           NULL::BIGINT AS payment_id, charge AS amount
    FROM charges
    UNION ALL
    SELECT customer_id, paid_at, 'PAYMENT', payment_id, -amount
    FROM counted_payments SEMI JOIN leases USING (customer_id)
)
SELECT customer_id, row_number() OVER lines AS line_number, entry_time, entry_type, payment_id,
       amount, (sum(amount) OVER lines)::DECIMAL(18, 2) AS balance
FROM entries
WINDOW lines AS (PARTITION BY customer_id ORDER BY entry_time, entry_type, payment_id)
