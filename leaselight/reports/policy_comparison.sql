-- Today's dues under twelve combinations of limits.
-- uses: leases_today
WITH tried AS (
    SELECT free_days, stub_days, emi_cents, (paid * 100)::HUGEINT AS paid_cents,
           registration_date + free_days AS last_free,
           last_day(last_free) - last_free AS days_left,
           if(days_left > stub_days,
              (emi_cents * days_left * 10 // day(last_day(last_free)) + 5) // 10, emi_cents)
               AS first_cents,
           greatest(
               date_diff('month', last_free, run_date) + (days_left > stub_days)::INT
               - if(paid_cents < first_cents, 0,
                    1 + ((paid_cents - first_cents) * 10000000 + emi_cents)
                        // nullif(emi_cents * 10000000, 0)), 0) AS owed
    FROM leases_today, (VALUES (15), (30), (45)) f(free_days), (VALUES (0), (6)) s(stub_days)
    WHERE NOT owned
),
limits AS (
    FROM (VALUES (15), (30), (45)) f(free_days), (VALUES (0), (6)) s(stub_days),
         (VALUES (2), (3)) e(exclusion_dues)
)
SELECT free_days, stub_days, exclusion_dues, count(*) FILTER (owed = 0) AS current_leases,
       count(*) FILTER (owed BETWEEN 1 AND exclusion_dues - 1) AS grace_leases,
       count(*) FILTER (owed >= exclusion_dues) AS excluded_leases,
       coalesce(sum(owed), 0)::BIGINT AS months_owed
FROM limits LEFT JOIN tried USING (free_days, stub_days)
GROUP BY ALL
