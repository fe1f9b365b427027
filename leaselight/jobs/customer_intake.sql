-- Every customer's prices and status.
SELECT customer_id, registration_date, product_code, monthly_emi, unlock_price,
       CASE WHEN registration_date IS NULL THEN 'NO_REGISTRATION_DATE'
            WHEN monthly_emi IS NULL THEN 'UNKNOWN_PRODUCT'
            WHEN registration_date > DATE '2026-05-05' THEN 'NOT_YET_REGISTERED'
            ELSE 'ACCEPTED' END AS status
FROM customers LEFT JOIN products USING (product_code)
