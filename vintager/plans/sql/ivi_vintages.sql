-- Every figure a vacancy series ever had for a month, with the time from which and until which it was current.
WITH facts AS ({ivi_facts}), figures AS (
  SELECT f.*, l.downloaded_at, l.fetch_id FROM facts f JOIN file_ledger l USING (path)
  QUALIFY row_number() OVER (PARTITION BY anzsco_code, geo_area, skill_level, period, index_type, file_type, l.fetch_id
                             ORDER BY sheet_idx DESC, row_idx DESC, col_idx DESC) = 1
), starts AS (
  SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS starts FROM figures
  WINDOW w AS (PARTITION BY anzsco_code, geo_area, skill_level, period, index_type, file_type ORDER BY downloaded_at, fetch_id)
)
SELECT anzsco_code, geo_area, skill_level, period, index_type, file_type, row_number() OVER w, value, downloaded_at,
  lead(downloaded_at) OVER w
FROM starts WHERE starts
WINDOW w AS (PARTITION BY anzsco_code, geo_area, skill_level, period, index_type, file_type ORDER BY downloaded_at, fetch_id)
