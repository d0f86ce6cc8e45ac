-- Regular patients of the directory's clinics, with their diabetes status.
-- uses: clinic_term_expansion, diabetes_period_status
WITH patients AS (
    SELECT empi, count(*) AS n_visits FROM encounters
    WHERE clinic_name IN (SELECT term FROM clinic_term_expansion WHERE term <> '')
    GROUP BY empi HAVING count(*) >= 2
)
SELECT empi, n_visits, max(t2dcase) AS rt2dcase, min(period) FILTER (t2dcase = 2) AS first_case_period
FROM patients LEFT JOIN (SELECT * FROM diabetes_period_status WHERE period <= 10) USING (empi)
GROUP BY empi, n_visits
