-- The four shares on which payers are segmented.
-- uses: leases, counted_payments
SELECT customer_id, avg((day(paid_at) >= 25)::INT) AS early_share,
       avg((day(paid_at) <= 5)::INT) AS grace_share,
       avg((amount < monthly_emi)::INT) AS small_share,
       count(DISTINCT payment_month) / date_diff('month', min(payment_month), DATE '2026-06-01')
           AS active_share
FROM counted_payments JOIN leases USING (customer_id)
WHERE amount > 0
GROUP BY customer_id
HAVING count(*) >= 3
