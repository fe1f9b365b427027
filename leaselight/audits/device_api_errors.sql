-- Failed calls by day, error and firmware.
-- uses: distinct_calls
WITH bodies AS (
    SELECT *,
           if(json_valid(response) AND regexp_matches(response, '^\s*\{'), response, NULL) AS body
    FROM distinct_calls
    WHERE NOT accepted
)
SELECT called_at::DATE AS call_date,
       CASE WHEN response IS NULL THEN 'NO_RESPONSE'
            WHEN body IS NULL THEN 'UNREADABLE'
            WHEN json_type(body, '$.error.code') = 'VARCHAR' THEN body ->> '$.error.code'
            ELSE 'UNKNOWN' END AS error_code,
       CASE WHEN json_type(body, '$.unit.firmware') = 'VARCHAR' THEN body ->> '$.unit.firmware'
            ELSE 'UNKNOWN' END AS firmware,
       count(*) AS calls, count(DISTINCT customer_id) AS customers
FROM bodies
GROUP BY ALL
