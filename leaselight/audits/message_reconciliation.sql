-- The messages that were due since November 2025 beside the gateways' attempts.
-- uses: all_events
WITH due AS (
    SELECT customer_id, trigger_date, message_type, true AS is_due
    FROM all_events WHERE message_type IS NOT NULL
),
fates AS (
    SELECT customer_id, trigger_date, message_type, is_due, count(attempt_id) AS attempts,
           list(delivery_status) AS statuses,
           count(*) FILTER (delivery_status = 'DELIVERED') AS deliveries,
           min(attempted_at) FILTER (delivery_status = 'DELIVERED') AS first_delivered_at
    FROM due FULL JOIN (SELECT DISTINCT * FROM message_log)
        USING (customer_id, trigger_date, message_type)
    GROUP BY ALL
)
SELECT customer_id, trigger_date, message_type,
       ['NOT_DUE', 'NEVER_SENT', 'DELIVERED_TWICE', 'DELIVERED', 'WITHHELD', 'NO_RECIPIENT',
        'UNDELIVERED']
       [list_position([is_due IS NULL, attempts = 0, deliveries > 1, deliveries = 1,
                       list_contains(statuses, 'WITHHELD'), list_contains(statuses, 'NO_RECIPIENT'),
                       true], true)] AS status,
       attempts, first_delivered_at
FROM fates
WHERE trigger_date BETWEEN DATE '2025-11-01' AND DATE '2026-05-05'
