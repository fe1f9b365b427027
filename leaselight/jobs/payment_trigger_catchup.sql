-- Activations of hours whose run never succeeded.
-- uses: light_windows
SELECT customer_id, payment_hour, light_start_date, light_end_date,
       count(run_id) AS failed_attempts,
       coalesce(light_end_date >= DATE '2026-05-05', true) AS still_current
FROM light_windows
LEFT JOIN (FROM job_runs WHERE job_name = 'payment_trigger')
    ON scheduled_for = payment_hour + INTERVAL 1 HOUR
WHERE activates AND payment_hour >= TIMESTAMP '2026-03-01'
GROUP BY customer_id, payment_hour, light_start_date, light_end_date
HAVING count(*) FILTER (run_status = 'SUCCEEDED') = 0
