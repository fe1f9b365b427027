-- Spells of light: each start that no other window reaches, up to the first end that none extends.
-- uses: leases, light_windows, all_graces
WITH windows AS (
    SELECT customer_id, greatest(first_day, registration_date) AS first_day, final_day
    FROM (
        SELECT customer_id, registration_date AS first_day, free_end AS final_day FROM leases
        UNION ALL
        SELECT customer_id, if(is_unlocked, payment_hour::DATE, light_start_date),
               coalesce(light_end_date, DATE '9000-01-01')
        FROM light_windows WHERE activates
        UNION ALL
        SELECT customer_id, light_start_date, light_end_date FROM all_graces
    ) JOIN leases USING (customer_id)
),
starts AS (
    SELECT w.customer_id, w.first_day FROM windows w ANTI JOIN windows o
        ON o.customer_id = w.customer_id AND w.first_day - 1 BETWEEN o.first_day AND o.final_day
),
ends AS (
    SELECT w.customer_id, w.final_day FROM windows w ANTI JOIN windows o
        ON o.customer_id = w.customer_id AND w.final_day + 1 BETWEEN o.first_day AND o.final_day
)
SELECT customer_id, first_day AS spell_start,
       nullif(min(final_day), DATE '9000-01-01') AS spell_end,
       (spell_end - spell_start + 1)::INT AS lit_days
FROM starts JOIN ends USING (customer_id)
WHERE final_day >= first_day
GROUP BY customer_id, first_day
