-- New-vacancy counts by occupation: every Occupation sheet of a new-vacancies workbook, one row per series row
-- and non-blank period header.
WITH files AS (
  SELECT path FROM file_ledger WHERE path IS NOT NULL AND dataset = 'total_vacancies'
), sheets AS (
  SELECT DISTINCT r.path, r.sheet_idx, r.cells AS h
  FROM sheet_rows r JOIN files USING (path)
  WHERE r.row_idx = 0 AND lower(trim(r.sheet_name)) = 'occupation'
), periods AS (
  SELECT path, sheet_idx, col_idx,
    CASE WHEN h[col_idx + 1].ts IS NOT NULL THEN strftime(h[col_idx + 1].ts, '%b %Y')
         WHEN h[col_idx + 1].text IS NOT NULL THEN regexp_replace(h[col_idx + 1].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
         WHEN h[col_idx + 1].num IS NOT NULL THEN CASE WHEN h[col_idx + 1].num = floor(h[col_idx + 1].num)
              THEN CAST(CAST(h[col_idx + 1].num AS BIGINT) AS VARCHAR) ELSE CAST(h[col_idx + 1].num AS VARCHAR) END
         ELSE '' END AS period
  FROM (SELECT path, sheet_idx, h, unnest(generate_series(3, len(h) - 1)) AS col_idx FROM sheets)
), body AS (
  SELECT path, sheet_idx, row_idx, cells,
    CASE WHEN cells[2].text IS NOT NULL THEN regexp_replace(cells[2].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
         WHEN cells[2].num IS NOT NULL AND NOT isnan(cells[2].num) THEN CAST(CAST(trunc(cells[2].num) AS BIGINT) AS VARCHAR)
         ELSE '' END AS code_text,
    CASE WHEN cells[3].text IS NOT NULL THEN regexp_replace(cells[3].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
         WHEN cells[3].num IS NOT NULL THEN CASE WHEN cells[3].num = floor(cells[3].num)
              THEN CAST(CAST(cells[3].num AS BIGINT) AS VARCHAR) ELSE CAST(cells[3].num AS VARCHAR) END
         ELSE '' END AS anzsco_title
  FROM (SELECT DISTINCT path, sheet_idx, row_idx, cells FROM sheet_rows WHERE row_idx > 0)
), series AS (
  SELECT b.path, b.sheet_idx, b.row_idx, b.cells, b.anzsco_title,
    CASE WHEN isnan(b.cells[1].num) THEN NULL ELSE CAST(trunc(b.cells[1].num) AS INTEGER) END AS level,
    CASE WHEN b.code_text IN ('', '-') OR lower(b.code_text) = 'nan' THEN '' ELSE b.code_text END AS anzsco_code
  FROM body b JOIN (SELECT DISTINCT path, sheet_idx FROM sheets) s USING (path, sheet_idx)
)
SELECT s.path, s.sheet_idx, s.row_idx, p.col_idx, 'occupation' AS dimension_type, s.level, s.anzsco_code,
       s.anzsco_title, '' AS geo_area, '' AS geo_type, '' AS parent_geo, p.period,
       CASE WHEN isnan(s.cells[p.col_idx + 1].num) THEN NULL ELSE s.cells[p.col_idx + 1].num END AS value
FROM series s JOIN periods p USING (path, sheet_idx)
WHERE p.period <> '' AND s.anzsco_title <> ''
