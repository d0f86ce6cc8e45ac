-- The requested rows as legacy deliveries had them.
-- uses: requested_rows
SELECT * EXCLUDE (legacy) FROM requested_rows WHERE legacy
