-- HbA1c and glucose laboratory results with the latest visit at or before them.
-- uses: event_rows, concept_rows
WITH results AS (
    SELECT empi, concept, event_time AS measured_at, result_value FROM concept_rows
    WHERE source_table = 'labs' AND concept IN ('hba1c', 'glucose')
), visits AS (
    SELECT empi, event_time AS visit_at, max(encounter_number) AS encounter_number FROM event_rows
    WHERE source_table = 'encounters' AND event_time IS NOT NULL GROUP BY empi, event_time
)
SELECT results.*, visit_at, encounter_number, date_diff('second', visit_at, measured_at) // 86400 AS days_since_visit
FROM results ASOF LEFT JOIN visits ON results.empi = visits.empi AND measured_at >= visit_at
