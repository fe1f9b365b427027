-- Every invoice as an email, worded by cutting the template into placeholders and plain text.
-- uses: invoices
SELECT customer_id, trigger_date, nullif(trim(email, ' '), '') AS recipient, amount_due,
       due_date AS period_start, period_end,
       'https://pay.example.invalid/a/' || account_number AS payment_link,
       array_to_string(
           [coalesce(CASE piece WHEN '{owner_name}' THEN owner_name
                                WHEN '{account_number}' THEN account_number
                                WHEN '{amount_due}' THEN amount_due::VARCHAR
                                WHEN '{due_date}' THEN due_date::VARCHAR END, piece)
            FOR piece IN regexp_extract_all(template, '\{\w+\}|\{|[^{]+')], '')
           || e'\n\nAmount due: ' || amount_due
           || e'\nBilling period: ' || due_date || ' to ' || period_end
           || e'\nPay here: ' || payment_link AS body,
       CASE WHEN recipient IS NULL THEN 'NO_RECIPIENT'
            WHEN template IS NULL THEN 'NO_TEMPLATE' ELSE 'READY' END AS status
FROM invoices JOIN customers USING (customer_id) LEFT JOIN templates USING (message_type)
