-- The first and last free day of each lease.
-- uses: leases
SELECT customer_id, registration_date, free_end AS free_days_end FROM leases
