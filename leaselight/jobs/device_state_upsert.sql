-- Each unit's state on May 5th, compared with April 20th.
-- uses: leases, light_timeline
WITH spells AS (
    SELECT *, DATE '2026-05-05' BETWEEN spell_start AND coalesce(spell_end, 'infinity') AS has_now,
           DATE '2026-04-20' BETWEEN spell_start AND coalesce(spell_end, 'infinity') AS has_then
    FROM light_timeline JOIN leases USING (customer_id)
)
SELECT customer_id, bool_or(has_now) AS is_on,
       coalesce(max(spell_start) FILTER (has_now),
                max(spell_end) FILTER (spell_end < DATE '2026-05-05') + 1) AS state_since,
       max(spell_end) FILTER (has_now) AS on_until,
       CASE WHEN registration_date > DATE '2026-04-20' THEN 'NEW'
            WHEN is_on = bool_or(has_then) THEN 'UNCHANGED'
            WHEN is_on THEN 'SWITCHED_ON' ELSE 'SWITCHED_OFF' END AS state_change
FROM spells
GROUP BY customer_id, registration_date
