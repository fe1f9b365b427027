-- The share of leases that reach each billed month without having been excluded.
-- uses: leases, dues_history
WITH at_risk AS (
    SELECT product_code, (row_number() OVER months)::INT AS month_number,
           tier IN ('FINAL_NOTICE', 'RECOVERY') AS is_event
    FROM dues_history JOIN leases USING (customer_id)
    WINDOW months AS (PARTITION BY customer_id ORDER BY billing_month
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY bool_and(tier IN ('CURRENT', 'DUE')) OVER months IS NOT FALSE
),
counts AS (
    SELECT product_code, month_number, count(*) AS at_risk,
           count(*) FILTER (is_event) AS newly_excluded
    FROM at_risk
    GROUP BY ALL
)
SELECT *, product(1 - newly_excluded / at_risk)
              OVER (PARTITION BY product_code ORDER BY month_number) AS survival
FROM counts
