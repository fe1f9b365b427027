-- The fifty largest recovery cases of each area.
-- uses: leases_today
SELECT customer_id, service_area,
       (row_number() OVER (PARTITION BY service_area ORDER BY owed DESC, customer_id))::INT
           AS priority,
       dues AS outstanding_dues, owed::DECIMAL(18, 2) AS arrears, phone_number
FROM (
    SELECT *, least(first_charge + monthly_emi * (billed - 1), unlock_price) - paid AS owed
    FROM leases_today
    WHERE dues >= 3 AND NOT owned
)
QUALIFY priority <= 50
