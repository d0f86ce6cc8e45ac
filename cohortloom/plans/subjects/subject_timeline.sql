-- Every event row with its concepts, the number of its day in its subject's history, and the days since the last.
-- uses: event_rows, concept_rows
WITH tags AS (
    SELECT row_id, string_agg(concept, ',' ORDER BY concept) AS concepts FROM concept_rows GROUP BY row_id
), days AS (
    SELECT empi, event_day,
        (row_number() OVER in_turn)::INTEGER AS day_no,
        (event_day - lag(event_day) OVER in_turn)::INTEGER AS gap_days
    FROM (SELECT DISTINCT empi, event_day FROM event_rows WHERE event_day IS NOT NULL)
    WINDOW in_turn AS (PARTITION BY empi ORDER BY event_day)
)
SELECT empi, source_table, event_time AS event_at, year(event_time)::INTEGER AS event_year,
    coalesce(item, clinic_name) AS item, coalesce(result_value, code) AS detail, concepts, day_no, gap_days
FROM event_rows LEFT JOIN tags USING (row_id) LEFT JOIN days USING (empi, event_day)
