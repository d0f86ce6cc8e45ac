-- The diabetes study's table.
-- uses: carried_periods
SELECT * EXCLUDE (legacy) FROM carried_periods WHERE NOT legacy
