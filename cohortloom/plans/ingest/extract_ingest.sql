-- The well-formed lines of the medication files, once for each time that they are listed.
-- uses: split_lines
SELECT nullif(fields[1], '') AS empi, nullif(fields[2], '') AS medication_date, nullif(fields[3], '') AS medication,
    nullif(fields[4], '') AS clinic, nullif(fields[5], '') AS inpatient_outpatient
FROM split_lines
JOIN (SELECT line AS listed FROM split_lines WHERE ends_with(file_path, '/filelist_Med')) ON listed = file_path
WHERE extract_name = 'Med' AND kind = 'good'
