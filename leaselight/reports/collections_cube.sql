-- Collections with every subtotal.
-- uses: leases, counted_payments
SELECT payment_month, product_code, channel, count(*) AS payments,
       count(DISTINCT customer_id) AS payers, sum(amount)::DECIMAL(18, 2) AS net_amount,
       sum(greatest(-amount, 0))::DECIMAL(18, 2) AS refunded
FROM (
    SELECT * REPLACE (coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown') AS channel)
    FROM counted_payments JOIN leases USING (customer_id)
)
GROUP BY CUBE (payment_month, product_code, channel)
HAVING count(*) > 0
