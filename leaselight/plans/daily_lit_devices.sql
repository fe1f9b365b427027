-- Lit and dark units, counted lease by lease and day by day.
-- uses: lease_days, light_timeline
SELECT product_code, run_date AS calendar_day, count(*) AS leases,
       count(*) FILTER (spell_end IS NULL OR spell_end >= run_date) AS lit_devices,
       count(*) FILTER (spell_end < run_date) AS dark_devices,
       count(*) FILTER (spell_start = run_date) AS switched_on,
       count(*) FILTER (spell_end = run_date - 1) AS switched_off
FROM lease_days d ASOF JOIN light_timeline t
    ON d.customer_id = t.customer_id AND d.run_date >= t.spell_start
GROUP BY ALL
