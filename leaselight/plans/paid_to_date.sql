-- Each account's highest and latest running total.
-- uses: cumulative_payments
SELECT customer_id, max(cumulative_paid_so_far) AS paid_to_date,
       arg_max(cumulative_paid_so_far, payment_hour) AS net_paid
FROM cumulative_payments
GROUP BY ALL
