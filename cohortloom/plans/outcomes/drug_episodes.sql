-- Runs of prescriptions without a gap of over 90 days.
-- uses: concept_rows
WITH gaps AS (
    SELECT empi, concept, event_day,
        event_day - lag(event_day) OVER (PARTITION BY empi, concept ORDER BY event_day) AS gap
    FROM concept_rows
    WHERE event_day IS NOT NULL
        AND concept IN ('t1_drug', 't2_drug', 'insulin', 'noninsulin_drug', 'diabetes_drug', 'statin', 'lipid_drug')
), numbered AS (
    SELECT *, (sum(if(gap <= 90, 0, 1)) OVER (PARTITION BY empi, concept ORDER BY event_day))::INTEGER AS episode_no
    FROM gaps
)
SELECT empi, concept, episode_no, min(event_day) AS start_day, max(event_day) AS end_day, count(*) AS n_prescriptions
FROM numbered
GROUP BY ALL
