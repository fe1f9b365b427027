-- Earned activations against the calls about them.
-- uses: light_windows, distinct_calls
SELECT customer_id, payment_hour,
       CASE WHEN activates IS NULL THEN 'NO_PAYMENT'
            WHEN count(*) FILTER (accepted) > 1 THEN 'SENT_TWICE'
            WHEN bool_or(accepted) THEN 'CONFIRMED'
            WHEN count(call_id) > 0 THEN 'REJECTED' ELSE 'NEVER_SENT' END AS status,
       count(call_id) AS calls, min(called_at) FILTER (accepted) AS first_accepted_at
FROM light_windows FULL JOIN distinct_calls USING (customer_id, payment_hour)
WHERE payment_hour BETWEEN TIMESTAMP '2026-03-01' AND TIMESTAMP '2026-05-04 23:00'
  AND activates IS NOT FALSE
GROUP BY customer_id, payment_hour, activates
