-- The first 25 subjects of each status in the order of a hash of their id.
-- uses: diabetes_period_status
SELECT top_status,
    (row_number() OVER (PARTITION BY top_status ORDER BY sha256('review:' || empi)))::INTEGER AS draw_no,
    empi,
    count(*) OVER (PARTITION BY top_status) AS stratum_size
FROM (SELECT empi, max(t2dcase) AS top_status FROM diabetes_period_status GROUP BY empi)
QUALIFY draw_no <= 25
