-- The light windows of all payments at once.
-- uses: light_windows
SELECT * EXCLUDE (start_rule) FROM light_windows
