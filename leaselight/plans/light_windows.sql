-- The light that each payment hour bought.
-- uses: lease_hours, light_start
SELECT customer_id, payment_hour, start_rule, light_start_date,
       if(start_rule > 1, (first_month + to_months(cover_after))::DATE - 1, NULL) AS light_end_date,
       if(start_rule > 1, greatest(light_end_date - light_start_date + 1, 0), NULL)::INT
           AS days_of_light,
       start_rule = 1 AS is_unlocked, is_unlocked OR days_of_light > 0 AS activates
FROM lease_hours JOIN light_start USING (customer_id, payment_hour)
