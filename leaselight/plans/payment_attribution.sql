-- The overlap of each hour's new money with each charge.
-- uses: lease_hours, instalment_schedule
WITH new_money AS (
    SELECT *, greatest(lag(peak) OVER (PARTITION BY customer_id ORDER BY payment_hour), 0) AS old
    FROM lease_hours
),
shares AS (
    SELECT customer_id, payment_hour, billing_month AS covering_month,
           (least(total, unlock_price - remaining)
            - greatest(old, unlock_price - remaining - charge))::DECIMAL(18, 2) AS amount,
           ['ARREARS', 'SAME_MONTH', 'ADVANCE']
               [2 + sign(date_diff('month', payment_hour, billing_month))] AS timing
    FROM new_money JOIN instalment_schedule USING (customer_id)
)
SELECT * FROM shares WHERE amount > 0
