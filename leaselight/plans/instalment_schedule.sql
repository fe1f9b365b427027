-- Every lease's instalments up to its unlock price.
-- uses: leases
WITH months AS (
    SELECT *, unnest(range(1, (unlock_price / monthly_emi)::BIGINT + 4))::INT AS n
    FROM leases WHERE monthly_emi > 0
),
priced AS (
    SELECT *, if(n = 1, first_charge, monthly_emi) AS price,
           unlock_price - sum(price) OVER (PARTITION BY customer_id ORDER BY n) + price AS open
    FROM months
)
SELECT customer_id, n AS instalment_number, (first_month + to_months(n - 1))::DATE AS billing_month,
       greatest(billing_month, free_end + 1) AS due_date,
       least(price, open)::DECIMAL(18, 2) AS charge, (open - charge)::DECIMAL(18, 2) AS remaining
FROM priced
WHERE open > 0
