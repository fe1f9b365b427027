-- The activations of all payments in a single batch, with their JSON bodies.
-- uses: light_windows
SELECT customer_id, payment_hour, 1 AS revision,
       if(is_unlocked, 'UNLOCK', 'PAYMENT') AS activation_reason, account_number, light_start_date,
       light_end_date, days_of_light,
       to_json(struct_pack(account_number, activation_reason := activation_reason, light_start_date,
                           light_end_date, days_of_light))::VARCHAR AS payload
FROM light_windows JOIN customers USING (customer_id)
WHERE activates
