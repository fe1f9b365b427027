-- The six candidate start dates of each payment hour, of which the first that applies is taken.
-- uses: lease_hours
WITH months AS (
    SELECT *, date_trunc('month', payment_hour)::DATE AS payment_month,
           (first_month + to_months(cover_before))::DATE AS covering_month,
           date_diff('month', covering_month, payment_month) AS months_late
    FROM lease_hours
)
SELECT customer_id, payment_hour, payment_month, covering_month,
       list_position([total >= unlock_price, months_late > 0,
                      months_late = 0 AND day(payment_hour) <= 5, months_late = 0,
                      last_day(free_end) = last_day(covering_month), true], true) AS start_rule,
       [free_end + 1, payment_hour::DATE, covering_month + 5, last_day(covering_month) + 1,
        free_end + 1, covering_month][start_rule] AS light_start_date
FROM months
