-- Runs of bad months, told apart by the number of good months before them.
-- uses: dues_history
WITH marked AS (
    SELECT *, outstanding_dues >= 2 AND tier <> 'OWNED' AS is_bad,
           count_if(NOT is_bad) OVER (PARTITION BY customer_id ORDER BY billing_month)
               AS good_before
    FROM dues_history
)
SELECT customer_id, min(billing_month) AS first_month, max(billing_month) AS last_month,
       count(*)::INT AS spell_months, max(outstanding_dues) AS peak_dues,
       last_month < DATE '2026-04-01' AS is_cured
FROM marked
WHERE is_bad
GROUP BY customer_id, good_before
