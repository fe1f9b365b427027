-- Each device call once, and whether the API accepted it.
SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS accepted FROM device_calls
