-- Every lease's tier at the run.
-- uses: leases_today
SELECT customer_id, dues AS outstanding_dues,
       if(owned, 'OWNED',
          ['CURRENT', 'DUE', 'FINAL_NOTICE', 'RECOVERY'][least(dues, 3) + 1]) AS tier,
       owned OR dues >= 2 AS is_excluded, if(owned, NULL, missed_month) AS first_missed_month,
       (run_date - first_missed_month + 1)::INT AS days_overdue
FROM leases_today
