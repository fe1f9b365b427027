-- Moves between the tiers of consecutive months.
-- uses: dues_history
SELECT later.billing_month, earlier.tier AS from_tier, later.tier AS to_tier, count(*) AS leases,
       count(*) / sum(count(*)) OVER (PARTITION BY later.billing_month, earlier.tier) AS share
FROM dues_history earlier
JOIN dues_history later
    ON later.customer_id = earlier.customer_id
   AND later.billing_month = earlier.billing_month + INTERVAL 1 MONTH
GROUP BY later.billing_month, earlier.tier, later.tier
