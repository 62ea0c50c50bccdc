WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
copies AS (
    SELECT text, max(doc_id) AS keep_id, count(*) AS group_size FROM lowered GROUP BY text
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM lowered JOIN copies USING (text)
