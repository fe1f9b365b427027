-- Each payment's lag into each feed, of which the percentiles are taken.
-- uses: distinct_payments
SELECT feed, coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown') AS channel,
       floor((epoch_us(arrived_at) - epoch_us(paid_at)) / 1000000)::BIGINT AS seconds
FROM distinct_payments
JOIN (
    SELECT payment_id, 'SOURCE' AS feed, received_at AS arrived_at FROM distinct_payments
    UNION ALL
    SELECT payment_id, 'ACCOUNTS', min(posted_at) FROM account_postings GROUP BY payment_id
) USING (payment_id)
WHERE paid_at IS NOT NULL
