-- Graces against the settlement of their months.
-- uses: leases, payment_grace, monthly_grace, bill_settlement
SELECT grace_month, activation_reason, product_code, count(*) AS grants,
       sum(light_end_date - light_start_date + 1)::BIGINT AS light_days,
       count(*) FILTER (settled_hour < light_end_date + 1) AS paid_in_window,
       count(*) FILTER (settled_hour >= light_end_date + 1) AS paid_later,
       count(*) - count(settled_hour) AS unpaid
FROM (FROM payment_grace UNION ALL FROM monthly_grace) g
JOIN leases USING (customer_id)
LEFT JOIN bill_settlement b ON b.customer_id = g.customer_id AND billing_month = grace_month
GROUP BY ALL
