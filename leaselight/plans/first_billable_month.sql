-- Each lease's first bill.
-- uses: leases
SELECT customer_id, free_end AS free_days_end, first_month AS first_billable_month_start,
       first_length::INT AS first_billable_month_days, first_days::INT AS first_billable_days,
       first_charge AS first_billable_amount
FROM leases
