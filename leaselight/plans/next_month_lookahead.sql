-- The following month's figures on each row of the dues panel.
-- uses: outstanding_dues
SELECT customer_id, billing_month, lead(billing_month) OVER months AS next_month,
       lead(months_billed) OVER months AS next_months_billed, next_month_dues
FROM outstanding_dues
WINDOW months AS (PARTITION BY customer_id ORDER BY billing_month)
