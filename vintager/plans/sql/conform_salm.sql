-- Smoothed LGA small-area estimates as quarterly warehouse observations; when two period labels map to one
-- quarter, the latest revision wins.
WITH facts AS (
  SELECT path, sheet_idx, row_idx, col_idx, geo_code, geo_type, geo_name, measure, period, smoothed, value
  FROM ({salm_smoothed_facts})
), latest AS (
  SELECT f.*, l.downloaded_at, l.fetch_id,
    row_number() OVER (PARTITION BY geo_code, geo_type, measure, period, smoothed
                       ORDER BY l.downloaded_at DESC, l.fetch_id DESC, sheet_idx DESC, row_idx DESC, col_idx DESC) AS r
  FROM facts f JOIN file_ledger l USING (path)
), parsed AS (
  SELECT *, string_split_regex(regexp_replace(period, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[\s\x{00A0}]+') AS t
  FROM latest WHERE r = 1 AND smoothed AND geo_type = 'lga' AND value IS NOT NULL
), quarters AS (
  SELECT *, t[2] || '-Q' || CASE left(t[1], 3) WHEN 'Mar' THEN '1' WHEN 'Jun' THEN '2' WHEN 'Sep' THEN '3'
                                               WHEN 'Dec' THEN '4' END AS quarter
  FROM parsed
  WHERE len(t) = 2 AND regexp_full_match(t[2], '[0-9]+') AND left(t[1], 3) IN ('Mar', 'Jun', 'Sep', 'Dec')
), keyed AS (
  SELECT *, row_number() OVER (PARTITION BY measure, geo_code, quarter
                               ORDER BY downloaded_at DESC, fetch_id DESC, sheet_idx DESC, row_idx DESC,
                                        col_idx DESC) AS k
  FROM quarters
)
SELECT 'jsa_labour' AS source_dataset, 'labour' AS topic, 'labour_salm_' || measure AS metric, 'lga' AS geo_type,
       geo_code, quarter AS period, geo_name,
       last_day(make_date(CAST(t[2] AS INTEGER), CAST(right(quarter, 1) AS INTEGER) * 3, 1)) AS period_date,
       CAST(value AS DECIMAL(38, 12)) AS value,
       CASE WHEN measure = 'unemployment_rate' THEN 'percent' ELSE 'persons' END AS unit
FROM keyed WHERE k = 1
