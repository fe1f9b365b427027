-- Groups of accounts, by following shared contact details until nothing new is reached.
WITH RECURSIVE contacts AS (
    SELECT customer_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS contact
    FROM customers WHERE length(contact) >= 9
    UNION ALL
    SELECT customer_id, lower(trim(email, ' ')) FROM customers WHERE contains(email, '@')
),
reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT reached.customer_id, theirs.customer_id
    FROM reached
    JOIN contacts ours ON ours.customer_id = member
    JOIN contacts theirs USING (contact)
)
SELECT own.customer_id, min(member) AS group_id, count(*) AS group_size,
       coalesce(bool_or(other.registration_date < own.registration_date), false) AS is_repeat
FROM reached
JOIN customers own USING (customer_id)
JOIN customers other ON other.customer_id = member
GROUP BY own.customer_id
