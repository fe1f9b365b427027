-- Each switch-off since December 2025 with the overdue notices of the 30 days before it.
-- uses: light_timeline
WITH warnings AS (
    SELECT s.customer_id, spell_end + 1 AS off_date, attempt_id, attempted_at, message_type,
           delivery_status = 'DELIVERED' AS delivered
    FROM light_timeline s
    LEFT JOIN (SELECT DISTINCT * FROM message_log
               WHERE message_type IN ('FIRST_WARNING', 'RESTRICTION_WARNING', 'OVERDUE_ALERT',
                                      'FINAL_NOTICE', 'RECOVERY_NOTICE')) m
        ON m.customer_id = s.customer_id AND attempted_at::DATE BETWEEN spell_end - 29 AND spell_end
    WHERE spell_end + 1 BETWEEN DATE '2025-12-01' AND DATE '2026-05-05'
)
SELECT customer_id, off_date,
       CASE WHEN bool_or(delivered) THEN 'WARNED'
            WHEN count(attempt_id) > 0 THEN 'UNREACHED' ELSE 'NOT_WARNED' END AS verdict,
       count(attempt_id) AS attempts, max(attempted_at) FILTER (delivered) AS last_warned_at,
       last(message_type ORDER BY attempted_at, attempt_id) FILTER (delivered) AS last_warning_type
FROM warnings
GROUP BY customer_id, off_date
