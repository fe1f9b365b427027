-- Each lease's months through July 2026, with the days after its free period counted one by one.
-- uses: leases
WITH days AS (
    SELECT customer_id, free_end,
           unnest(generate_series(date_trunc('month', registration_date), DATE '2026-07-31',
                                  INTERVAL 1 DAY)) AS day
    FROM leases
)
SELECT customer_id, date_trunc('month', day)::DATE AS billing_month, count(*)::INT AS month_days,
       count_if(day > free_end)::INT AS billable_days, count_if(day > free_end) > 6 AS is_billable
FROM days
GROUP BY ALL
