WITH page AS (
    SELECT page_id, ifnull(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS digest_bits,
           min(page_id) OVER (PARTITION BY ifnull(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       -- Base 32 writes five bits as one of these letters.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || digest_bits[place:place + 4])::INTEGER]
           FOR place IN range(1, 160, 5)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM page
