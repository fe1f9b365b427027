-- The non-zero charges through May 2026, with each lease's total so far.
-- uses: instalment_schedule
SELECT *, sum(charge) OVER (PARTITION BY customer_id ORDER BY billing_month) AS charged_so_far
FROM instalment_schedule
WHERE charge <> 0 AND billing_month <= DATE '2026-05-01'
