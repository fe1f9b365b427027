-- Registered customers with their product's prices.
-- uses: read_customers
SELECT customer_id, product_code, monthly_emi, unlock_price
FROM read_customers LEFT JOIN products USING (product_code)
