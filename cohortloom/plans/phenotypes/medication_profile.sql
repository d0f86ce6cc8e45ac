-- Exposure to five drug classes, ever and recently, with the latest drug of two of them.
-- uses: concept_rows
WITH classes AS (
    SELECT empi, concept, 1 AS ever, max(if(event_time >= TIMESTAMP '2019-03-03', 1, 0)) AS recent,
        first(medication ORDER BY event_time DESC NULLS LAST, medication DESC) AS latest
    FROM concept_rows
    WHERE concept IN ('statin', 'lipid_drug', 'diabetes_drug', 'noninsulin_drug')
        OR (concept = 'insulin' AND lower(inpatient_outpatient) = 'outpatient')
    GROUP BY empi, concept
)
SELECT empi,
    max(ever) FILTER (concept = 'statin') AS statin_ever,
    max(recent) FILTER (concept = 'statin') AS statin_now_max,
    max(ever) FILTER (concept = 'lipid_drug') AS lipid_ever,
    max(recent) FILTER (concept = 'lipid_drug') AS lipid_now_max,
    max(latest) FILTER (concept = 'lipid_drug') AS lipidmed_name,
    max(ever) FILTER (concept = 'diabetes_drug') AS diamed_ever,
    max(recent) FILTER (concept = 'diabetes_drug') AS diamed_now_max,
    max(ever) FILTER (concept = 'insulin') AS insulin_ever,
    max(recent) FILTER (concept = 'insulin') AS insulin_now_max,
    max(ever) FILTER (concept = 'noninsulin_drug') AS oadmed_ever,
    max(recent) FILTER (concept = 'noninsulin_drug') AS oadmed_now_max,
    max(latest) FILTER (concept = 'noninsulin_drug') AS oad_names
FROM classes
GROUP BY empi
