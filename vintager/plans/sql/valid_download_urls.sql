-- Every distinct URL of the ledger and the seed catalogue, valid when a scheme and '://' precede a non-empty host.
WITH urls AS (
  SELECT url FROM file_ledger WHERE url IS NOT NULL
  UNION
  SELECT url FROM seed_files WHERE url IS NOT NULL
)
SELECT url, regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+') AS valid FROM urls
