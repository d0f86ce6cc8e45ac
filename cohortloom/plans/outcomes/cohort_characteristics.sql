-- The cardiometabolic study described by diabetes status.
-- uses: phenotype_table, diabetes_period_status
SELECT top_status, count(*) AS n_subjects, count(*) FILTER (obese = 1) AS n_obese,
    count(*) FILTER (ckd_60 = 1) AS n_ckd_60, count(*) FILTER (statin_ever = 1) AS n_statin,
    avg(max_a1c) AS mean_max_a1c, median(max_a1c) AS median_max_a1c
FROM phenotype_table
LEFT JOIN (SELECT empi, max(t2dcase) AS top_status FROM diabetes_period_status GROUP BY empi) USING (empi)
GROUP BY top_status
