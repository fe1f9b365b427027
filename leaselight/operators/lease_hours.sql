-- Each lease's payment hours with running totals, the highest so far, and the months they cover.
-- uses: leases, cumulative_payments
WITH totals AS (
    SELECT *, cumulative_paid_so_far AS total,
           max(total) OVER (PARTITION BY customer_id ORDER BY payment_hour) AS peak
    FROM cumulative_payments JOIN leases USING (customer_id)
),
covered AS (
    SELECT *,
           [if(x < first_charge, 0,
               1 + (((x - first_charge) * 100)::HUGEINT * 10000000 + emi_cents)
                   // nullif(emi_cents * 10000000, 0))::INT
            FOR x IN [cumulative_paid_before, total, peak]] AS covers
    FROM totals
)
SELECT *, covers[1] AS cover_before, covers[2] AS cover_after, covers[3] AS peak_cover FROM covered
