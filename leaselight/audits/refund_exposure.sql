-- Leases whose net total is below their highest.
-- uses: leases_today
SELECT customer_id, paid AS paid_to_date, net AS net_paid,
       (paid - net)::DECIMAL(18, 2) AS overstated_by, dues AS reported_dues,
       greatest(billed - net_cover, 0) AS true_dues,
       owned AND net < unlock_price AS wrongly_unlocked
FROM leases_today
WHERE net < paid
