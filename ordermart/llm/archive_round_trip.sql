-- What the archives must hold, stated from the pages alone.
WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[place : place + 4])::INT] FOR place IN range(1, 160, 5)], ''
    ) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    refers_to
FROM payloads
