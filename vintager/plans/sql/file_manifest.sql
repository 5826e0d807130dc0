-- Every ledger row that landed a file, with its extension and whether it is a workbook.
SELECT path, fetch_id, site, dataset, filename, file_hash, size_bytes, downloaded_at AS landed_at,
  CASE WHEN contains(filename, '.') THEN lower(regexp_extract(filename, '\.([^.]*)$', 1)) ELSE '' END AS extension,
  (CASE WHEN contains(filename, '.') THEN lower(regexp_extract(filename, '\.([^.]*)$', 1)) ELSE '' END)
    IN ('xlsx', 'xls') AS is_workbook
FROM file_ledger WHERE path IS NOT NULL
