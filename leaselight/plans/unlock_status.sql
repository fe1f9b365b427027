-- Each lease's progress to ownership.
-- uses: leases_today, lease_hours
SELECT customer_id, paid AS paid_to_date,
       greatest(unlock_price - paid, 0)::DECIMAL(18, 2) AS remaining, owned AS is_unlocked,
       (SELECT min(payment_hour) FROM lease_hours h
        WHERE h.customer_id = l.customer_id AND total >= unlock_price * 0.5) AS halfway_hour,
       (SELECT min(payment_hour) FROM lease_hours h
        WHERE h.customer_id = l.customer_id AND total >= unlock_price) AS unlocked_hour
FROM leases_today l
