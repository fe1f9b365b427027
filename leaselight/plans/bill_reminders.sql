-- Reminders of the 28th, about next month, and of the 1st, about this month.
-- uses: lease_days
SELECT customer_id, run_date AS trigger_date,
       if(ahead, 'BILL_REMINDER', 'DUE_REMINDER') AS message_type,
       (least(first_charge + monthly_emi * (if(ahead, next_billed, billed) - 1), unlock_price)
        - paid)::DECIMAL(18, 2) AS amount_due,
       greatest(if(ahead, next_month, run_month), free_end + 1) AS due_date
FROM (SELECT *, day(run_date) = 28 AS ahead FROM lease_days WHERE day(run_date) IN (1, 28))
WHERE if(ahead, next_dues, dues) > 0 AND NOT owned
