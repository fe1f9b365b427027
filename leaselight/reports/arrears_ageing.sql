-- The unsettled part of each charge, by age.
-- uses: charges, leases_today
SELECT product_code, service_area,
       ['0-29', '30-59', '60-89', '90+'][least((run_date - due_date) // 30, 3) + 1] AS age_band,
       count(DISTINCT customer_id) AS leases,
       sum(least(charge, charged_so_far - paid))::DECIMAL(18, 2) AS unpaid
FROM charges JOIN leases_today USING (customer_id)
WHERE due_date <= run_date AND charged_so_far > paid
GROUP BY ALL
