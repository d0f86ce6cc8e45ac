-- The files of the glucose-baseline analysis.
SELECT file_path, split_part(file_path, '/', 1) AS folder, split_part(file_path, '/', -1) AS file_name,
    split_part(file_name, '_', 1) AS label, count(*) AS n_rows, count(DISTINCT empi) AS n_subjects
FROM variable_rows
WHERE regexp_matches(
    file_path, '^(clinical/|survey/|demographic/.*Do[bd]_gluc_bsl|last_records/.*LastClinical_gluc_bsl)')
GROUP BY file_path
