WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           nullif(min(page_id) OVER (PARTITION BY html), page_id) AS earlier
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND earlier IS NOT NULL, 'revisit', 'response') AS record_type,
       if(payload_bytes >= 100, earlier, NULL) AS refers_to
FROM payloads
