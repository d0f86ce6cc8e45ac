SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    CASE WHEN strlen(payload) >= 100 AND row_number() OVER copies > 1 THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN record_type = 'revisit' THEN first(page_id) OVER copies END AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
