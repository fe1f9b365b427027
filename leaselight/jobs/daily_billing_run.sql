-- What the runs of May 1st and 5th issue.
-- uses: all_events
SELECT if(job_name = 'payment_trigger', trigger_date + 1, trigger_date) AS run_date, job_name,
       customer_id, kind, trigger_time
FROM all_events
WHERE run_date IN (DATE '2026-05-01', DATE '2026-05-05')
