-- The rows of the clinical variable files from 2000 on, with their label and period.
SELECT *, split_part(split_part(file_path, '/', -1), '_', 1) AS label,
    if(dt_yr > 2002, ceil((dt_yr - 2000) / 2), 1)::INTEGER AS period
FROM variable_rows
WHERE starts_with(file_path, 'clinical/') AND dt_yr >= 2000
