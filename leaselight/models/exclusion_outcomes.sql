-- Leases in good standing at October 2025's close, and whether they were excluded at January's.
-- uses: dues_history
SELECT customer_id, later.tier IN ('FINAL_NOTICE', 'RECOVERY') AS went_bad
FROM dues_history earlier JOIN dues_history later USING (customer_id)
WHERE earlier.billing_month = DATE '2025-10-01' AND earlier.tier IN ('CURRENT', 'DUE')
  AND later.billing_month = DATE '2026-01-01'
