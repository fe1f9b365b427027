-- Each billed month as it stood at 00:00 on the following 1st.
-- uses: lease_days
SELECT customer_id, (run_month - INTERVAL 1 MONTH)::DATE AS billing_month, paid AS paid_to_date,
       greatest(billed - 1 - cover, 0) AS outstanding_dues,
       if(owned, 'OWNED',
          ['CURRENT', 'DUE', 'FINAL_NOTICE', 'RECOVERY'][least(outstanding_dues, 3) + 1]) AS tier
FROM lease_days
WHERE run_date = run_month AND run_month > first_month
