-- Product-limit survival from the first BMI to a type 2 diagnosis.
-- uses: event_rows, concept_rows, measurements
WITH entries AS (
    SELECT empi, min(event_day) AS entry, first(amount ORDER BY event_day, amount DESC) >= 30 AS obese,
        max(event_day) AS last_bmi
    FROM measurements WHERE concept = 'bmi' AND amount IS NOT NULL AND event_day IS NOT NULL GROUP BY empi
), onsets AS (
    SELECT empi, min(event_day) AS onset FROM concept_rows WHERE concept = 't2_diagnosis' GROUP BY empi
), seen AS (
    SELECT empi, max(event_day) AS last_diagnosis FROM event_rows WHERE source_table = 'diagnoses' GROUP BY empi
), followed AS (
    SELECT obese, onset, (coalesce(onset, greatest(last_bmi, last_diagnosis)) - entry)::INTEGER AS follow_up_days
    FROM entries LEFT JOIN onsets USING (empi) LEFT JOIN seen USING (empi)
    WHERE onset IS NULL OR onset > entry
), steps AS (
    SELECT DISTINCT obese, follow_up_days,
        count(*) OVER (PARTITION BY obese ORDER BY follow_up_days DESC) AS n_at_risk,
        count(onset) OVER (PARTITION BY obese, follow_up_days) AS n_events
    FROM followed
)
SELECT *, product(1 - n_events / n_at_risk) OVER (PARTITION BY obese ORDER BY follow_up_days) AS survival
FROM steps
WHERE n_events > 0
