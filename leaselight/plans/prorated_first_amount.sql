-- The first charge beside the full instalment.
-- uses: leases
SELECT customer_id, monthly_emi, first_charge AS first_billable_amount,
       (monthly_emi - first_charge)::DECIMAL(18, 2) AS waived_amount
FROM leases
