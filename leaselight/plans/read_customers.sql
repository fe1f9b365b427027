-- Customers registered by the run date.
SELECT * FROM customers WHERE registration_date <= DATE '2026-05-05'
