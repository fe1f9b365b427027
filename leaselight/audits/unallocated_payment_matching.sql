-- Stray payments with the customers that their account number and phone point at.
-- uses: distinct_payments
WITH directory AS (
    SELECT customer_id, upper(regexp_replace(account_number, '[^A-Za-z0-9]', '', 'g')) AS account,
           regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone
    FROM customers
),
strays AS (
    SELECT payment_id, amount,
           (SELECT list(customer_id) FROM directory
            WHERE account = upper(regexp_replace(account_ref, '[^A-Za-z0-9]', '', 'g'))
              AND account <> '') AS by_account,
           (SELECT list(customer_id) FROM directory
            WHERE phone = regexp_replace(payer_phone, '[^0-9]', '', 'g')
              AND length(phone) >= 9) AS by_phone
    FROM distinct_payments ANTI JOIN customers USING (customer_id)
)
SELECT payment_id, amount,
       CASE WHEN len(by_account) = 1 THEN 'ACCOUNT_REF' WHEN len(by_phone) = 1 THEN 'PHONE'
            WHEN len(by_account) > 1 OR len(by_phone) > 1 THEN 'AMBIGUOUS'
            ELSE 'NONE' END AS matched_by,
       CASE matched_by WHEN 'ACCOUNT_REF' THEN by_account[1] WHEN 'PHONE' THEN by_phone[1] END
           AS matched_customer_id
FROM strays
