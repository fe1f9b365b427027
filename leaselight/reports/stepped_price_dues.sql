-- Dues when every billed month is priced by its lease year.
-- uses: leases_today
WITH months AS (SELECT *, unnest(range(billed)) AS n FROM leases_today),
priced AS (
    SELECT m.*, (coalesce(s.monthly_emi, m.monthly_emi) * 100)::BIGINT AS cents,
           if(n = 0, (cents * first_days * 10 // first_length + 5) // 10, cents) * 0.01 AS price
    FROM months m
    ASOF LEFT JOIN price_steps s ON s.product_code = m.product_code AND n // 12 + 1 >= lease_year
),
totals AS (
    SELECT customer_id, price, sum(price) OVER (PARTITION BY customer_id ORDER BY n) AS uncapped
    FROM priced
)
SELECT customer_id, least(coalesce(max(uncapped), 0), unlock_price)::DECIMAL(18, 2) AS charged,
       greatest(charged - paid, 0)::DECIMAL(18, 2) AS arrears,
       (count(*) FILTER (price > 0 AND uncapped - price < unlock_price
                         AND least(uncapped, unlock_price) > paid))::INT AS months_unpaid
FROM leases_today LEFT JOIN totals USING (customer_id)
GROUP BY customer_id, unlock_price, paid
