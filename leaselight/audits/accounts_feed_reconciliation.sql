-- Payments on which the source and the accounts feed disagree.
-- uses: distinct_payments
WITH posted AS (
    FROM account_postings WHERE posted_at < TIMESTAMP '2026-05-05' AND payment_id IS NOT NULL
),
compared AS (
    SELECT payment_id,
           CASE WHEN count(received_at) = 0 THEN 'NO_SOURCE'
                WHEN count(posting_id) = 0 THEN 'NOT_POSTED'
                WHEN count(posting_id) > 1 THEN 'POSTED_TWICE'
                WHEN bool_or(a.customer_id = p.customer_id) IS NOT TRUE THEN 'WRONG_CUSTOMER'
                WHEN bool_or(a.amount = p.amount) IS NOT TRUE THEN 'WRONG_AMOUNT' END AS issue,
           min(p.amount) AS source_amount, count(posting_id) AS postings,
           coalesce(sum(a.amount), 0)::DECIMAL(18, 2) AS posted_amount
    FROM distinct_payments p FULL JOIN posted a USING (payment_id)
    WHERE received_at IS NULL
       OR (p.customer_id IS NOT NULL AND paid_at IS NOT NULL AND p.amount IS NOT NULL
           AND received_at >= TIMESTAMP '2026-03-01' AND received_at < TIMESTAMP '2026-05-05')
    GROUP BY payment_id
)
SELECT * FROM compared WHERE issue IS NOT NULL
