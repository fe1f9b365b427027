-- Every lease at the run.
-- uses: lease_days
SELECT * FROM lease_days WHERE run_date = DATE '2026-05-05'
