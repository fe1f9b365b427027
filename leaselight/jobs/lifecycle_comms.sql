-- The milestones earned on the run date.
-- uses: milestone_schedule
SELECT customer_id, trigger_date,
       (trigger_date - registration_date)::INT AS days_since_registration, message_type, phone_number
FROM milestone_schedule JOIN customers USING (customer_id)
WHERE status = 'SENT' AND trigger_date = DATE '2026-05-05'
