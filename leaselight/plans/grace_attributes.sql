-- What decides May 2026's monthly grace.
-- uses: leases_today, counted_payments
SELECT customer_id, free_end < run_month AS free_days_ended,
       last_day(free_end) = last_day(run_month) AS free_days_end_this_month,
       first_days < first_length AS has_proration,
       customer_id IN (SELECT customer_id FROM counted_payments WHERE paid_at >= DATE '2026-05-01')
           AS payment_made_before_5th,
       CASE WHEN owned THEN 'OWNED' WHEN dues >= 2 THEN 'EXCLUDED' WHEN dues = 0 THEN 'NOTHING_DUE'
            WHEN last_hour >= run_month THEN 'FORFEITED' ELSE 'GRANTED' END AS verdict
FROM leases_today
