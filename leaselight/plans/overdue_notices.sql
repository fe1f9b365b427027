-- Days on which a lease stood on a rung of the overdue ladder.
-- uses: lease_days
SELECT customer_id, run_date AS trigger_date, missed_month AS first_missed_month, notice_day,
       message_type
FROM lease_days
JOIN (VALUES (3, 'FIRST_WARNING'), (5, 'RESTRICTION_WARNING'), (35, 'OVERDUE_ALERT'),
             (60, 'FINAL_NOTICE'), (90, 'RECOVERY_NOTICE')) AS ladder(notice_day, message_type)
    ON run_date - missed_month + 1 = notice_day
WHERE run_date > free_end AND NOT owned
