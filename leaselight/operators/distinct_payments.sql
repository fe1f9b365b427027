-- Each payment once.
SELECT DISTINCT * FROM payments
