-- Newest non-skipped hash per filename; ties on time go to the larger fetch id.
SELECT filename, file_hash, downloaded_at FROM (
  SELECT filename, file_hash, downloaded_at,
         row_number() OVER (PARTITION BY filename ORDER BY downloaded_at DESC, fetch_id DESC) AS rn
  FROM file_ledger WHERE NOT skipped AND file_hash IS NOT NULL
) WHERE rn = 1
