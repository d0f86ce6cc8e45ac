-- The diabetes study's table as legacy deliveries had it.
-- uses: carried_periods
SELECT * EXCLUDE (legacy) FROM carried_periods WHERE legacy
