-- Revisions of each vacancy series: months with a figure, months with different figures in different files,
-- and the largest difference between a month's first and last figure.
WITH facts AS ({ivi_facts}), figures AS (
  SELECT f.*, l.downloaded_at, l.fetch_id FROM facts f JOIN file_ledger l USING (path)
  QUALIFY row_number() OVER (PARTITION BY anzsco_code, geo_area, skill_level, period, index_type, file_type, l.fetch_id
                             ORDER BY sheet_idx DESC, row_idx DESC, col_idx DESC) = 1
), months AS (
  SELECT anzsco_code, geo_area, skill_level, index_type, file_type, period, count(DISTINCT value) AS n,
    abs(last(value ORDER BY downloaded_at, fetch_id) - first(value ORDER BY downloaded_at, fetch_id)) AS revision
  FROM figures WHERE value IS NOT NULL GROUP BY ALL
)
SELECT anzsco_code, geo_area, skill_level, index_type, file_type, count(*), count(*) FILTER (n > 1), max(revision)
FROM months GROUP BY ALL
