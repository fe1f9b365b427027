-- Runs of a customer's payments no more than 30 minutes apart.
-- uses: distinct_payments
WITH marked AS (
    SELECT *, paid_at > lag(paid_at) OVER (PARTITION BY customer_id ORDER BY paid_at)
                        + INTERVAL 30 MINUTE AS after_pause
    FROM distinct_payments
    WHERE customer_id IS NOT NULL AND paid_at IS NOT NULL AND amount > 0
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY paid_at) AS n
    FROM marked
)
SELECT customer_id, min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at,
       count(*) AS payment_count, sum(amount)::DECIMAL(18, 2) AS amount,
       date_trunc('hour', first_paid_at) <> date_trunc('hour', last_paid_at) AS crosses_hour
FROM numbered
GROUP BY customer_id, n
