-- Each distinct window that the runs of April 20th and May 5th offer, with the first to offer it.
-- uses: leases, counted_payments
WITH seen AS (
    SELECT *, unnest([TIMESTAMP '2026-04-20', TIMESTAMP '2026-05-05']) AS run FROM counted_payments
),
hours AS (
    SELECT run, customer_id, payment_hour, sum(amount) AS paid,
           sum(sum(amount)) OVER (PARTITION BY run, customer_id ORDER BY payment_hour) AS total
    FROM seen
    WHERE paid_at < run AND received_at < run
    GROUP BY run, customer_id, payment_hour
),
months AS (
    SELECT *, total >= unlock_price AS owned,
           [(first_month + to_months(if(x < first_charge, 0,
                1 + (((x - first_charge) * 100)::HUGEINT * 10000000 + emi_cents)
                    // nullif(emi_cents * 10000000, 0))::INT))::DATE
            FOR x IN [total - paid, total]] AS unpaid
    FROM hours JOIN leases USING (customer_id)
    WHERE registration_date <= run AND payment_hour >= run - INTERVAL 720 HOUR
),
offers AS (
    SELECT *, date_diff('month', unpaid[1], payment_hour) AS months_late,
           [free_end + 1, payment_hour::DATE, unpaid[1] + 5, last_day(unpaid[1]) + 1, free_end + 1,
            unpaid[1]]
           [list_position([owned, months_late > 0, months_late = 0 AND day(payment_hour) <= 5,
                           months_late = 0, last_day(free_end) = last_day(unpaid[1]), true], true)]
               AS light_start_date,
           if(owned, NULL, unpaid[2] - 1) AS light_end_date
    FROM months
)
SELECT customer_id, payment_hour, min(run) AS written_by, light_start_date, light_end_date,
       sha256(concat_ws('|', customer_id, if(owned, 'UNLOCK', 'PAYMENT'), payment_hour,
                        light_start_date, coalesce(light_end_date::VARCHAR, 'none'))) AS dedup_key
FROM offers
WHERE owned OR light_end_date >= light_start_date
GROUP BY ALL
