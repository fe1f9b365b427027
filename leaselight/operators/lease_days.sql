-- Every lease at 00:00 on every day since its registration: what it had paid and what it owed.
-- uses: leases, lease_hours
WITH days AS (
    SELECT *, unnest(generate_series(registration_date, DATE '2026-05-05', INTERVAL 1 DAY)) AS run
    FROM leases
),
paid AS (
    SELECT days.*, run::DATE AS run_date, date_trunc('month', run)::DATE AS run_month,
           coalesce(h.peak, 0) AS paid, coalesce(h.total, 0) AS net, h.cover_after AS net_cover,
           h.payment_hour AS last_hour,
           CASE WHEN h.payment_hour IS NOT NULL THEN h.peak_cover
                WHEN days.first_charge > 0 THEN 0
                WHEN days.monthly_emi > 0 THEN 1 END AS cover
    FROM days ASOF LEFT JOIN lease_hours h
        ON days.customer_id = h.customer_id AND days.run > h.payment_hour
)
SELECT *,
       (run_month + INTERVAL 1 MONTH)::DATE AS next_month,
       paid >= unlock_price AS owned,
       greatest(date_diff('month', first_month, run_month) + 1, 0)::INT AS billed,
       greatest(date_diff('month', first_month, run_month) + 2, 0)::INT AS next_billed,
       greatest(billed - cover, 0) AS dues,
       greatest(next_billed - cover, 0) AS next_dues,
       if(dues > 0, run_month - to_months(dues - 1), NULL)::DATE AS missed_month
FROM paid
