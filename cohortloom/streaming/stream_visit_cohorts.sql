-- Listed-clinic visits per subject, once all have arrived.
-- uses: concept_rows
SELECT empi, count(*) AS n_visits, count(*) >= 2 AS two_or_more, max(event_time) AS last_visit_date
FROM concept_rows
WHERE concept = 'listed_clinic'
GROUP BY empi
