-- Runs of days on which a lease owed nothing and lay in no spell of light.
-- uses: lease_days, light_timeline
WITH wronged AS (
    SELECT d.customer_id, run_date,
           run_date - (row_number() OVER (PARTITION BY d.customer_id ORDER BY run_date))::INT AS run
    FROM lease_days d ASOF JOIN light_timeline t
        ON d.customer_id = t.customer_id AND d.run_date >= t.spell_start
    WHERE monthly_emi > 0 AND dues = 0 AND spell_end < run_date
      AND run_date BETWEEN free_end + 1 AND DATE '2026-05-04'
)
SELECT customer_id, min(run_date) AS dark_from, max(run_date) AS dark_to, count(*)::INT AS dark_days
FROM wronged
GROUP BY customer_id, run
