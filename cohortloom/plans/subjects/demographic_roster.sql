-- Study ids, insurers and demographics of all subjects.
SELECT subject_id, empi, hospital_mrn, insurance_1, insurance_2, insurance_3, gender, date_of_birth, spoken_language,
    race, marital_status, religion, is_a_veteran, vital_status, date_of_death
FROM crosswalk FULL JOIN contacts USING (empi) FULL JOIN demographics USING (empi)
