-- The dates and length of each payment hour's light.
-- uses: light_windows
SELECT customer_id, payment_hour, light_start_date, light_end_date, days_of_light FROM light_windows
