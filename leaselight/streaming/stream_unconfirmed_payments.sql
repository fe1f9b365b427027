-- Payments without an accepted call in the following hour.
-- uses: counted_payments, distinct_calls
SELECT payment_id, p.customer_id, paid_at, amount, count(call_id) AS failed_calls
FROM counted_payments p
LEFT JOIN distinct_calls c
    ON c.customer_id = p.customer_id AND c.payment_hour = p.payment_hour
   AND called_at BETWEEN paid_at AND paid_at + INTERVAL 60 MINUTE
WHERE amount > 0 AND paid_at >= TIMESTAMP '2026-03-01'
GROUP BY payment_id, p.customer_id, paid_at, amount
HAVING bool_or(accepted) IS NOT TRUE
