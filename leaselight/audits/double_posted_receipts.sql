-- Payments that share a receipt with an earlier one.
-- uses: distinct_payments
SELECT payment_id, upper(trim(receipt_ref, ' ')) AS receipt,
       first_value(payment_id) OVER arrivals AS original_payment_id, customer_id, amount,
       (customer_id IS NOT DISTINCT FROM first_value(customer_id) OVER arrivals)
           AND (amount IS NOT DISTINCT FROM first_value(amount) OVER arrivals) AS same_details
FROM distinct_payments
WHERE receipt <> ''
WINDOW arrivals AS (PARTITION BY receipt ORDER BY received_at, payment_id)
QUALIFY payment_id <> original_payment_id
