-- Every lease's balance in every month, summed by product.
-- uses: leases, account_statements
WITH grid AS (
    SELECT customer_id, product_code,
           unnest(generate_series(DATE '2021-01-01', DATE '2026-04-01', INTERVAL 1 MONTH))::DATE
               AS billing_month
    FROM leases
),
balances AS (
    SELECT grid.*,
           sum(if(entry_time < billing_month, amount, 0)) AS opening,
           sum(if(entry_time >= billing_month AND entry_type = 'CHARGE', amount, 0)) AS charges,
           sum(if(entry_time >= billing_month AND amount < 0, -amount, 0)) AS receipts,
           sum(if(entry_time >= billing_month AND entry_type = 'PAYMENT' AND amount > 0, amount, 0))
               AS refunds,
           coalesce(sum(amount), 0) AS closing
    FROM grid
    LEFT JOIN account_statements s
        ON s.customer_id = grid.customer_id AND entry_time < billing_month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT product_code, billing_month,
       sum(COLUMNS(['opening', 'charges', 'receipts', 'refunds', 'closing']))::DECIMAL(18, 2),
       sum(greatest(closing, 0))::DECIMAL(18, 2) AS arrears,
       sum(greatest(-closing, 0))::DECIMAL(18, 2) AS credit
FROM balances
GROUP BY product_code, billing_month
