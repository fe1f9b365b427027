-- Graces granted on the last day of a month.
-- uses: lease_days
SELECT customer_id, next_month AS grace_month, run_date AS trigger_date,
       greatest(next_month, free_end + 1) AS light_start_date, next_month + 4 AS light_end_date,
       'PAYMENT_GRACE' AS activation_reason
FROM lease_days
WHERE run_date + 1 = next_month AND next_dues = 1 AND NOT owned AND free_end < next_month + 4
