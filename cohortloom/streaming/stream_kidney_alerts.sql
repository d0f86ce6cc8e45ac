-- The first delivery by which a subject's low eGFR results span 30 days, for each limit.
-- uses: measurements
WITH known AS (
    SELECT empi, egfr_limit, delivered_at AS alerted_at,
        min(event_time) OVER so_far AS first_low, max(event_time) OVER so_far AS last_low
    FROM (SELECT *, unnest([60, 45, 30, 15]) AS egfr_limit FROM measurements WHERE concept = 'egfr')
    WHERE source_table = 'labs' AND amount < egfr_limit AND event_time IS NOT NULL
    WINDOW so_far AS (PARTITION BY empi, egfr_limit ORDER BY delivered_at)
)
SELECT * FROM known
WHERE first_low + INTERVAL 30 DAY <= last_low
QUALIFY row_number() OVER (PARTITION BY empi, egfr_limit ORDER BY alerted_at) = 1
