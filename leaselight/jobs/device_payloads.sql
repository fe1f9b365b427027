-- The cycle's activations with their JSON bodies.
-- uses: all_events
SELECT customer_id, trigger_time, activation_reason, account_number, light_start_date,
       light_end_date, (light_end_date - light_start_date + 1)::INT AS days_of_light,
       to_json(struct_pack(account_number, activation_reason, light_start_date, light_end_date,
                           days_of_light := days_of_light))::VARCHAR AS payload
FROM all_events JOIN customers USING (customer_id)
WHERE activation_reason IS NOT NULL AND trigger_date >= DATE '2026-04-06'
