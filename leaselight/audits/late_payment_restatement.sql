-- Hours whose total, less the payments that had not landed by their end, is not the true one.
-- uses: lease_hours, counted_payments
WITH unseen AS (
    SELECT h.customer_id, h.payment_hour, sum(amount) AS missing
    FROM lease_hours h
    JOIN (FROM counted_payments WHERE received_at >= payment_hour + INTERVAL 1 HOUR) p
        ON p.customer_id = h.customer_id AND p.paid_at < h.payment_hour + INTERVAL 1 HOUR
       AND p.received_at >= h.payment_hour + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT customer_id, payment_hour, (total - missing)::DECIMAL(18, 2) AS seen_total,
       total AS true_total,
       if(seen_total < first_charge, 0,
          1 + (((seen_total - first_charge) * 100)::HUGEINT * 10000000 + emi_cents)
              // nullif(emi_cents * 10000000, 0))::INT AS seen_months,
       cover_after AS true_months
FROM lease_hours JOIN unseen USING (customer_id, payment_hour)
WHERE missing <> 0
