-- Each payment's wait for an accepted call, summed up by day.
-- uses: counted_payments, distinct_calls
WITH waits AS (
    SELECT paid_at::DATE AS payment_date,
           (SELECT (epoch_us(min(called_at)) - epoch_us(paid_at)) // 1000000
            FROM distinct_calls c
            WHERE accepted AND c.customer_id = p.customer_id AND c.payment_hour = p.payment_hour
              AND called_at >= paid_at) AS seconds
    FROM counted_payments p
    WHERE amount > 0 AND paid_at >= TIMESTAMP '2026-03-01'
)
SELECT payment_date, count(*) AS payments, count(seconds) AS confirmed,
       count(*) FILTER (seconds <= 3600) AS within_hour,
       list(seconds ORDER BY seconds)[(count(seconds) * 50 + 99) // 100] AS p50_seconds,
       list(seconds ORDER BY seconds)[(count(seconds) * 95 + 99) // 100] AS p95_seconds
FROM waits
GROUP BY payment_date
