-- Undated, late and new rows of every delivery.
-- uses: event_rows
WITH first_seen AS (
    SELECT * EXCLUDE (row_id, delivered_at), min(delivered_at) AS delivered_at FROM event_rows GROUP BY ALL
), novelty AS (
    SELECT source_table, delivered_at, count(*) AS n_new FROM first_seen GROUP BY ALL
)
SELECT source_table, delivered_at, count(*) AS n_rows, count(*) - count(event_time) AS n_undated,
    count(*) FILTER (event_time + INTERVAL 366 DAY <= delivered_at) AS n_late, coalesce(max(n_new), 0) AS n_new,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM event_rows LEFT JOIN novelty USING (source_table, delivered_at)
GROUP BY source_table, delivered_at
