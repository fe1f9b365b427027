-- Billable customers with their free period, first billed month and first charge.
WITH priced AS (
    SELECT *, registration_date + 30 AS free_end
    FROM customers JOIN products USING (product_code)
    WHERE registration_date <= DATE '2026-05-05'
),
chargeable AS (
    SELECT customer_id, date_trunc('month', free_end + n::INT)::DATE AS month, count(*) AS days
    FROM priced, range(1, 70) AS offsets(n)
    GROUP BY ALL
),
opening AS (
    SELECT customer_id, min(month) AS first_month, arg_min(days, month) AS first_days,
           day(last_day(first_month)) AS first_length
    FROM chargeable
    WHERE days > 6
    GROUP BY customer_id
)
SELECT *,
       (monthly_emi * 100)::HUGEINT AS emi_cents,
       (((emi_cents * first_days * 10 // first_length + 5) // 10)::BIGINT * 0.01)::DECIMAL(18, 2)
           AS first_charge
FROM priced JOIN opening USING (customer_id)
