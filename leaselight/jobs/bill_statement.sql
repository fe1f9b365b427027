-- The bills for May 2026.
-- uses: invoices, bill_reminders
SELECT customer_id, trigger_date, message_type,
       if(message_type = 'INVOICE', 'EMAIL', 'SMS') AS channel, amount_due, due_date,
       DATE '2026-05-31' AS period_end,
       if(channel = 'EMAIL', 'https://pay.example.invalid/a/' || account_number, NULL)
           AS payment_link
FROM (FROM invoices UNION ALL BY NAME FROM bill_reminders) JOIN customers USING (customer_id)
WHERE trigger_date >= DATE '2026-04-25'
