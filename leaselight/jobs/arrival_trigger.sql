-- The activating light windows when running totals follow the order of arrival.
-- uses: leases, counted_payments
WITH hours AS (
    SELECT customer_id,
           date_trunc('hour', greatest(paid_at, received_at, registration_date::TIMESTAMP))
               AS arrival_hour,
           sum(amount) AS paid, max(paid_at)::DATE AS paid_on
    FROM counted_payments JOIN leases USING (customer_id)
    GROUP BY ALL
),
totals AS (
    SELECT *, sum(paid) OVER (PARTITION BY customer_id ORDER BY arrival_hour) AS total
    FROM hours JOIN leases USING (customer_id)
    WHERE arrival_hour < TIMESTAMP '2026-05-05'
),
months AS (
    SELECT *, total >= unlock_price AS is_unlocked,
           [(first_month + to_months(if(x < first_charge, 0,
                1 + (((x - first_charge) * 100)::HUGEINT * 10000000 + emi_cents)
                    // nullif(emi_cents * 10000000, 0))::INT))::DATE
            FOR x IN [total - paid, total]] AS unpaid
    FROM totals
),
offers AS (
    SELECT *, date_diff('month', unpaid[1], paid_on) AS months_late,
           [free_end + 1, paid_on, unpaid[1] + 5, last_day(unpaid[1]) + 1, free_end + 1, unpaid[1]]
           [list_position([is_unlocked, months_late > 0, months_late = 0 AND day(paid_on) <= 5,
                           months_late = 0, last_day(free_end) = last_day(unpaid[1]), true], true)]
               AS light_start_date,
           if(is_unlocked, NULL, unpaid[2] - 1) AS light_end_date
    FROM months
)
SELECT customer_id, arrival_hour,
       [run FOR run IN [TIMESTAMP '2026-04-20', TIMESTAMP '2026-05-04 23:00:00',
                        TIMESTAMP '2026-05-05'] IF run > arrival_hour][1] AS written_by,
       light_start_date, light_end_date,
       (light_end_date - light_start_date + 1)::INT AS days_of_light, is_unlocked
FROM offers
WHERE is_unlocked OR light_end_date >= light_start_date
