-- Failures in each hour that starts on a quarter.
-- uses: distinct_calls
SELECT window_start, count(*) AS calls, count(*) FILTER (NOT accepted) AS failed,
       failed / calls AS failure_rate, failure_rate > 0.5 AS is_outage
FROM (
    SELECT accepted,
           time_bucket(INTERVAL 15 MINUTE, called_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM distinct_calls
)
GROUP BY window_start
