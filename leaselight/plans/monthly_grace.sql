-- Graces granted on the 5th.
-- uses: lease_days
SELECT customer_id, run_month AS grace_month, run_date AS trigger_date,
       greatest(run_date, free_end) + 1 AS light_start_date, next_month - 1 AS light_end_date,
       'MONTHLY_GRACE' AS activation_reason
FROM lease_days
WHERE day(run_date) = 5 AND dues = 1 AND NOT owned AND (last_hour >= run_month) IS NOT TRUE
