-- Invoices of the 25th.
-- uses: lease_days
SELECT customer_id, run_date AS trigger_date, 'INVOICE' AS message_type,
       (least(first_charge + monthly_emi * (next_billed - 1), unlock_price) - paid)::DECIMAL(18, 2)
           AS amount_due,
       greatest(next_month, free_end + 1) AS due_date, last_day(next_month) AS period_end
FROM lease_days
WHERE day(run_date) = 25 AND next_dues > 0 AND NOT owned
