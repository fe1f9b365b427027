-- Control totals of all events.
-- uses: all_events
SELECT date_trunc('month', trigger_date)::DATE AS trigger_month, kind, count(*) AS row_count,
       count(DISTINCT customer_id) AS customer_count
FROM all_events
GROUP BY ALL
