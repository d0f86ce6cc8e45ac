-- The lines of every landed file by kind, and how often manifests list it.
-- uses: split_lines
WITH listed AS (
    SELECT line AS file_path, count(*) AS times_listed FROM split_lines
    WHERE starts_with(split_lines.file_path, 'manifests/') GROUP BY line
)
SELECT file_path, extract_name,
    count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'header') AS n_headers,
    count(*) FILTER (kind = 'rejected') AS n_rejected, count(*) FILTER (kind = 'short') AS n_short,
    count(*) FILTER (kind = 'long') AS n_long, count(*) FILTER (kind = 'good') AS n_good,
    coalesce(max(times_listed), 0) AS times_listed
FROM split_lines LEFT JOIN listed USING (file_path)
WHERE starts_with(file_path, 'landing/')
GROUP BY file_path, extract_name
