-- Every instruction and message so far, with the job that issues it.
-- uses: light_windows, all_graces, overdue_notices, invoices, bill_reminders, milestone_schedule
SELECT *, coalesce(activation_reason, message_type) AS kind,
       coalesce(payment_hour, trigger_date::TIMESTAMP) AS trigger_time
FROM (
    SELECT 'payment_trigger' AS job_name, customer_id, payment_hour,
           payment_hour::DATE AS trigger_date, light_start_date, light_end_date,
           if(is_unlocked, 'UNLOCK', 'PAYMENT') AS activation_reason
    FROM light_windows WHERE activates
    UNION ALL BY NAME SELECT 'grace_trigger' AS job_name, * FROM all_graces
    UNION ALL BY NAME SELECT 'grace_trigger' AS job_name, * FROM overdue_notices
    UNION ALL BY NAME SELECT 'bill_statement' AS job_name, * FROM invoices
    UNION ALL BY NAME SELECT 'bill_statement' AS job_name, * FROM bill_reminders
    UNION ALL BY NAME
    SELECT 'lifecycle_comms' AS job_name, * FROM milestone_schedule WHERE status = 'SENT'
)
