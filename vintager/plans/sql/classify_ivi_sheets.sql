-- Index type of every sheet of a vacancy-index workbook from its trimmed, lower-cased name.
WITH sheets AS (
  SELECT DISTINCT r.path, r.sheet_idx, r.sheet_name
  FROM sheet_rows r JOIN (SELECT path FROM file_ledger WHERE path IS NOT NULL AND dataset = 'ivi') f USING (path)
), named AS (
  SELECT path, sheet_idx, sheet_name,
    CASE
      WHEN lower(trim(sheet_name)) IN ('seasonally adjusted', 'seasonally adjusted index', 'trend', 'trend index', 'averaged', 'indexed',
           'jsa remoteness', 'jsa northern australia')
        THEN replace(lower(trim(sheet_name)), ' ', '_')
      WHEN contains(replace(lower(sheet_name), ' ', ''), '4digit3monthaverage') THEN 'three_month_average'
      ELSE '' END AS index_type
  FROM sheets
)
SELECT path, sheet_idx, sheet_name, index_type, index_type <> '' AS is_data FROM named
