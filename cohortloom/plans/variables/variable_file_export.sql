-- Dated measurements with their distance from the first listed-clinic visit.
-- uses: measurements, concept_rows
WITH anchors AS (
    SELECT empi, min(event_day) AS anchor FROM concept_rows WHERE concept = 'listed_clinic' GROUP BY empi
)
SELECT concept AS label, empi, year(event_time)::INTEGER AS dt_yr, (event_day - anchor)::DOUBLE AS dt_diff,
    amount AS resultval
FROM measurements LEFT JOIN anchors USING (empi)
WHERE event_time IS NOT NULL
