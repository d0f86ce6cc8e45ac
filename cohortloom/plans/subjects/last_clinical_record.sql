-- Each subject's first and last dated record.
-- uses: event_rows
SELECT empi, min(event_time) AS first_record_at, max(event_time) AS last_record_at,
    first(source_table ORDER BY event_time DESC, source_table) AS last_source,
    date_diff('second', first_record_at, last_record_at) // 86400 AS follow_up_days,
    count(DISTINCT event_day) AS n_days
FROM event_rows
WHERE event_time IS NOT NULL
GROUP BY empi
