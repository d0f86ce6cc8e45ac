-- Subjects with at least one, and at least two, visits to the listed clinics.
-- uses: concept_rows
SELECT unnest(if(count(*) >= 2, [1, 2], [1])) AS min_visits, empi
FROM concept_rows
WHERE concept = 'listed_clinic'
GROUP BY empi
