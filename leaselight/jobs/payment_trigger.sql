-- The light windows of the last closed hour.
-- uses: light_windows
SELECT * EXCLUDE (start_rule) FROM light_windows WHERE payment_hour = TIMESTAMP '2026-05-04 23:00'
