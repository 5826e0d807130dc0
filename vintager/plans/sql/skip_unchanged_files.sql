-- Each landed, hashed file against the nearest earlier recorded hash of the same filename.
WITH prior AS (
  SELECT a.fetch_id, b.file_hash AS previous_hash,
         row_number() OVER (PARTITION BY a.fetch_id ORDER BY b.downloaded_at DESC, b.fetch_id DESC) AS rn
  FROM file_ledger a JOIN file_ledger b
    ON a.filename = b.filename AND NOT b.skipped AND b.file_hash IS NOT NULL
   AND (b.downloaded_at < a.downloaded_at OR (b.downloaded_at = a.downloaded_at AND b.fetch_id < a.fetch_id))
)
SELECT a.fetch_id, a.path, a.filename, a.file_hash, p.previous_hash,
       coalesce(p.previous_hash = a.file_hash, false) AS skip
FROM file_ledger a LEFT JOIN (SELECT * FROM prior WHERE rn = 1) p USING (fetch_id)
WHERE a.path IS NOT NULL AND a.file_hash IS NOT NULL
