-- Months billed that everything paid to date does not cover.
-- uses: months_billed, leases_today
SELECT m.*, greatest(m.months_billed - cover, 0) AS outstanding_dues,
       lead(outstanding_dues) OVER (PARTITION BY customer_id ORDER BY billing_month)
           AS next_month_dues
FROM months_billed m JOIN leases_today USING (customer_id)
