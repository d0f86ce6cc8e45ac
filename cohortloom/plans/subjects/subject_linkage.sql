-- All ids that each id reaches through shared hospital record numbers.
WITH RECURSIVE numbers AS (
    SELECT DISTINCT empi, regexp_replace(piece, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS mrn
    FROM (SELECT empi, unnest(string_split(hospital_mrn, ',')) AS piece FROM crosswalk)
    WHERE regexp_full_match(mrn, '[0-9]+')
), reached(empi, other) AS (
    SELECT empi, empi FROM crosswalk
    UNION
    SELECT reached.empi, far.empi
    FROM reached JOIN numbers AS near ON near.empi = reached.other JOIN numbers AS far ON far.mrn = near.mrn
)
SELECT empi, min(other) AS person_id, count(DISTINCT other) AS group_size FROM reached GROUP BY empi
