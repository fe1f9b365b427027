-- Each paying lease as of its last payment hour.
-- uses: lease_hours
SELECT customer_id, (sum(payment_count) OVER account)::BIGINT AS payment_count, total AS net_paid,
       last_paid_at, cover_after AS months_covered, total >= unlock_price AS is_unlocked,
       if(is_unlocked, NULL, first_month + to_months(nullif(cover_after, 0)))::DATE - 1
           AS paid_through
FROM lease_hours
WINDOW account AS (PARTITION BY customer_id)
QUALIFY payment_hour = max(payment_hour) OVER account
