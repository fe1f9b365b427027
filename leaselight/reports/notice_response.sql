-- Notices with the payments that followed them within a week.
-- uses: overdue_notices, counted_payments
WITH answers AS (
    SELECT n.customer_id, trigger_date, sum(amount) AS paid,
           (epoch_us(min(paid_at)) - epoch_us(trigger_date)) / 3600e6 AS hours
    FROM counted_payments p
    ASOF JOIN overdue_notices n ON p.customer_id = n.customer_id AND paid_at >= trigger_date
    WHERE amount > 0 AND paid_at < trigger_date + 7
    GROUP BY n.customer_id, trigger_date
)
SELECT date_trunc('month', trigger_date)::DATE AS notice_month, message_type, count(*) AS notices,
       count(paid) AS answered, coalesce(sum(paid), 0)::DECIMAL(18, 2) AS collected,
       avg(hours) AS mean_hours_to_pay
FROM overdue_notices LEFT JOIN answers USING (customer_id, trigger_date)
GROUP BY ALL
