-- Graces for the one to six days between a free period and its month's end.
-- uses: lease_days
SELECT customer_id, run_month AS grace_month, run_date AS trigger_date,
       free_end + 1 AS light_start_date, next_month - 1 AS light_end_date,
       'ROLLED_DAYS' AS activation_reason
FROM lease_days
WHERE day(run_date) = 5 AND last_day(run_date) - free_end BETWEEN 1 AND 6 AND NOT owned
