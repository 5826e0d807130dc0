-- Occupation codes of the vacancy-index facts: the title from the latest file holding the code (its first row),
-- level and parent read from an all-digit code.
WITH ranked AS (
  SELECT f.anzsco_code, f.anzsco_title,
    row_number() OVER (PARTITION BY f.anzsco_code
                       ORDER BY l.downloaded_at DESC, l.fetch_id DESC, f.sheet_idx, f.row_idx) AS r
  FROM ({ivi_facts}) f JOIN file_ledger l USING (path)
  WHERE f.anzsco_code <> ''
)
SELECT anzsco_code, anzsco_title,
  CAST(CASE WHEN regexp_full_match(anzsco_code, '[0-9]+') THEN length(anzsco_code) ELSE 0 END AS INTEGER) AS anzsco_level,
  CASE WHEN regexp_full_match(anzsco_code, '[0-9]+') THEN left(anzsco_code, length(anzsco_code) - 1) ELSE '' END
    AS parent_code,
  '' AS skill_level
FROM ranked WHERE r = 1
