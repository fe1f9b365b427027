-- The five milestones of each lease, judged on their days.
-- uses: leases, lease_days
WITH planned AS (
    SELECT customer_id, registration_date + unnest([1, 90, 365, 900, 1825]) AS run_date,
           unnest(['WELCOME', 'STABILITY', 'ANNIVERSARY', 'HALFWAY', 'OWNERSHIP']) AS message_type
    FROM leases
)
SELECT customer_id, message_type, run_date AS trigger_date,
       CASE WHEN run_date > DATE '2026-05-05' THEN 'UPCOMING'
            WHEN CASE message_type WHEN 'WELCOME' THEN true WHEN 'OWNERSHIP' THEN owned
                                   WHEN 'HALFWAY' THEN paid >= unlock_price * 0.5
                                   ELSE dues = 0 END THEN 'SENT'
            ELSE 'SKIPPED' END AS status
FROM planned LEFT JOIN lease_days USING (customer_id, run_date)
