"""DuckDB SQL that states what a query returns, where SQL can; the tests compare the two."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_id THEN 'revisit' ELSE 'response' END
           AS record_type,
       CASE WHEN record_type = 'revisit' THEN last_id END AS refers_to
FROM payloads
"""
