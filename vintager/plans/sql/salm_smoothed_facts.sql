-- Smoothed small-area estimates: one sheet per measure, blank codes continuing the code above, one row per
-- kept area row and period.
WITH files AS (
  SELECT path FROM file_ledger WHERE path IS NOT NULL AND dataset = 'salm_smoothed'
), sheets AS (
  SELECT DISTINCT r.path, r.sheet_idx, lower(r.sheet_name) AS n, r.cells AS h
  FROM sheet_rows r JOIN files USING (path) WHERE r.row_idx = 3
), measured AS (
  SELECT path, sheet_idx, h,
    CASE
      WHEN contains(n, 'unemployment rate') THEN 'unemployment_rate'
      WHEN contains(n, 'labour force') THEN 'labour_force'
      WHEN regexp_matches(n, 'unemployed persons?') THEN 'unemployed_persons'
      WHEN regexp_matches(n, '(sa2|lga).*\bunemploy(ment|ed)\b') THEN 'unemployed_persons'
      ELSE '' END AS measure,
    CASE WHEN contains(n, 'sa2') THEN 'sa2' WHEN contains(n, 'lga') THEN 'lga' ELSE '' END AS geo_type
  FROM sheets
), periods AS (
  SELECT path, sheet_idx, col_idx,
    CASE WHEN h[col_idx + 1].ts IS NOT NULL THEN strftime(h[col_idx + 1].ts, '%b %Y')
         WHEN h[col_idx + 1].text IS NOT NULL THEN regexp_replace(h[col_idx + 1].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
         WHEN h[col_idx + 1].num IS NOT NULL THEN CASE WHEN h[col_idx + 1].num = floor(h[col_idx + 1].num)
              THEN CAST(CAST(h[col_idx + 1].num AS BIGINT) AS VARCHAR) ELSE CAST(h[col_idx + 1].num AS VARCHAR) END
         ELSE '' END AS period
  FROM (SELECT path, sheet_idx, h, unnest(generate_series(2, len(h) - 1)) AS col_idx FROM measured WHERE measure <> '')
), body AS (
  SELECT b.path, b.sheet_idx, b.row_idx, b.cells, m.measure, m.geo_type,
    nullif(CASE WHEN b.cells[2].text IS NOT NULL
                  THEN regexp_replace(b.cells[2].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
                WHEN b.cells[2].num IS NOT NULL AND NOT isnan(b.cells[2].num)
                  THEN CAST(CAST(trunc(b.cells[2].num) AS BIGINT) AS VARCHAR)
                WHEN b.cells[2].ts IS NOT NULL THEN strftime(b.cells[2].ts, '%Y-%m-%d')
                ELSE '' END, '') AS own_code,
    coalesce(CASE WHEN b.cells[1].text IS NOT NULL
                    THEN regexp_replace(b.cells[1].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
                  WHEN b.cells[1].num IS NOT NULL THEN CASE WHEN b.cells[1].num = floor(b.cells[1].num)
                    THEN CAST(CAST(b.cells[1].num AS BIGINT) AS VARCHAR) ELSE CAST(b.cells[1].num AS VARCHAR) END
                  WHEN b.cells[1].ts IS NOT NULL THEN strftime(b.cells[1].ts, '%Y-%m-%d %H:%M:%S')
             END, '') AS geo_name
  FROM (SELECT DISTINCT path, sheet_idx, row_idx, cells FROM sheet_rows WHERE row_idx > 3) b
  JOIN measured m USING (path, sheet_idx)
  WHERE m.measure <> ''
), filled AS (
  SELECT *, last_value(own_code IGNORE NULLS) OVER (
      PARTITION BY path, sheet_idx ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS geo_code
  FROM body
), valued AS (
  SELECT f.*, bool_or(f.cells[p.col_idx + 1].num IS NOT NULL AND NOT isnan(f.cells[p.col_idx + 1].num))
           OVER (PARTITION BY f.path, f.sheet_idx, f.row_idx) AS has_value,
         p.col_idx, p.period
  FROM filled f JOIN periods p USING (path, sheet_idx)
  WHERE p.period <> '' AND f.geo_code IS NOT NULL
)
SELECT path, sheet_idx, row_idx, col_idx, geo_code, geo_type, geo_name, measure, period, true AS smoothed,
       CASE WHEN isnan(cells[col_idx + 1].num) THEN NULL ELSE cells[col_idx + 1].num END AS value
FROM valued WHERE has_value
