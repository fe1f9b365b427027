-- The cycle's messages, worded by cutting each template into placeholders and plain text.
-- uses: all_events
SELECT customer_id, trigger_date, message_type,
       if(message_type = 'INVOICE', 'EMAIL', 'SMS') AS channel,
       nullif(trim(if(channel = 'EMAIL', email, phone_number), ' '), '') AS recipient,
       array_to_string(
           [coalesce(CASE piece WHEN '{owner_name}' THEN owner_name
                                WHEN '{account_number}' THEN account_number
                                WHEN '{amount_due}' THEN amount_due::VARCHAR
                                WHEN '{due_date}' THEN due_date::VARCHAR END, piece)
            FOR piece IN regexp_extract_all(template, '\{\w+\}|\{|[^{]+')], '') AS message_text
FROM all_events JOIN customers USING (customer_id) LEFT JOIN templates USING (message_type)
WHERE message_type IS NOT NULL AND trigger_date >= DATE '2026-04-06'
