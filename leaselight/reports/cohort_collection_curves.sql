-- Each cohort's charges and payments through each month.
-- uses: leases, account_statements
WITH members AS (
    SELECT customer_id, date_trunc('month', registration_date)::DATE AS cohort_month FROM leases
),
ages AS (
    SELECT cohort_month, unnest(range(date_diff('month', cohort_month, DATE '2026-05-01')))::INT
               AS age_months,
           count(*) AS leases
    FROM members
    GROUP BY cohort_month
)
SELECT ages.*, sum(if(entry_type = 'CHARGE', amount, 0))::DECIMAL(18, 2) AS charged,
       sum(if(entry_type = 'PAYMENT', -amount, 0))::DECIMAL(18, 2) AS collected,
       collected::DOUBLE / nullif(charged, 0) AS collection_rate
FROM ages
LEFT JOIN (FROM account_statements JOIN members USING (customer_id)) s
    ON s.cohort_month = ages.cohort_month
   AND entry_time < ages.cohort_month + to_months(age_months + 1)
GROUP BY ages.cohort_month, age_months, leases
