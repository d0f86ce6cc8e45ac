-- Every archived line, stripped and split, with the extract whose header opens its file.
WITH headers(extract_name, header, item_field) AS (
    VALUES
        ('Phy', 'EMPI|Date|Concept_Name|Code_Type|Result|Units|Clinic|Inpatient_Outpatient|Encounter_number', 3),
        ('Lab', 'EMPI|Seq_Date_Time|Group_Id|Test_Id|Test_Description|Result|Result_Text|Abnormal_Flag'
            || '|Reference_Units|Reference_Range|Specimen_Type|Correction_Flag|Test_Status', 3),
        ('Med', 'EMPI|Medication_Date|Medication|Clinic|Inpatient_Outpatient', 3),
        ('Dia', 'EMPI|Date|Diagnosis_Name|Code_Type|Code', 3)
), stripped AS (
    SELECT file_path, line_no, regexp_replace(line_text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS line
    FROM extract_lines
), known AS (
    SELECT file_path, extract_name, item_field, len(string_split(header, '|')) AS width
    FROM stripped JOIN headers ON line_no = 1 AND line = header
)
SELECT file_path, line, extract_name,
    string_split(line, '|') AS fields,
    nullif(fields[item_field], '') AS item,
    CASE
        WHEN line = '' THEN 'blank'
        WHEN fields[1] = 'EMPI' THEN 'header'
        WHEN extract_name IS NULL THEN 'rejected'
        WHEN len(fields) < width THEN 'short'
        WHEN len(fields) > width THEN 'long'
        ELSE 'good'
    END AS kind
FROM stripped LEFT JOIN known USING (file_path)
