-- Addresses with the latest visit to a listed clinic.
-- uses: concept_rows
WITH visits AS (
    SELECT empi, max(event_time) AS last_visit_date FROM concept_rows WHERE concept = 'listed_clinic' GROUP BY empi
)
SELECT empi, address1, address2, city, state_code, zip, country, last_visit_date
FROM crosswalk FULL JOIN contacts USING (empi) FULL JOIN visits USING (empi)
