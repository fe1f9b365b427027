-- Phones behind at least a thousandth of the payments that have one.
-- uses: distinct_payments
SELECT regexp_replace(payer_phone, '[^0-9]', '', 'g') AS phone, count(*) AS payments,
       count(DISTINCT customer_id) AS accounts
FROM distinct_payments
WHERE length(phone) >= 9
GROUP BY phone
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
