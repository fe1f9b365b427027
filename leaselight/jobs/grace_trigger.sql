-- The last week's graces and notices.
-- uses: all_events
SELECT customer_id, trigger_date, kind, account_number, owner_name, phone_number,
       coalesce(grace_month, first_missed_month) AS billing_month, light_start_date, light_end_date
FROM all_events JOIN customers USING (customer_id)
WHERE job_name = 'grace_trigger' AND trigger_date >= DATE '2026-04-29'
