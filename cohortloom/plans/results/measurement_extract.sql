-- The requested rows.
-- uses: requested_rows
SELECT * EXCLUDE (legacy) FROM requested_rows WHERE NOT legacy
