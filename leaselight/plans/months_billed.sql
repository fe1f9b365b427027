-- The running count of billable months.
-- uses: billable_days, leases_today
SELECT customer_id, billing_month,
       (count_if(is_billable) OVER (PARTITION BY customer_id ORDER BY billing_month))::INT
           AS months_billed,
       paid AS paid_to_date
FROM billable_days JOIN leases_today USING (customer_id)
