-- Each lease's payments by calendar month.
-- uses: billing_calendar
SELECT customer_id, billing_month, month_paid, first_payment_date FROM billing_calendar
