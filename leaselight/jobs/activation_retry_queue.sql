-- Payloads with calls before the run, none of them accepted.
-- uses: distinct_calls
SELECT customer_id, payment_hour, count(*) AS attempts, min(called_at) AS first_called_at,
       max(called_at) AS last_called_at,
       last(http_status ORDER BY called_at, call_id) AS last_status
FROM distinct_calls
WHERE payment_hour IS NOT NULL AND called_at < TIMESTAMP '2026-05-05'
GROUP BY customer_id, payment_hour
HAVING NOT bool_or(accepted)
