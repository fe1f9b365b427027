-- Events of daily runs that never succeeded.
-- uses: all_events
SELECT e.job_name, customer_id, trigger_date, kind,
       (DATE '2026-05-05' - trigger_date)::INT AS days_behind
FROM all_events e
ANTI JOIN job_runs r
    ON r.job_name = e.job_name AND scheduled_for = trigger_time AND run_status = 'SUCCEEDED'
WHERE e.job_name <> 'payment_trigger' AND trigger_date >= DATE '2026-03-01'
