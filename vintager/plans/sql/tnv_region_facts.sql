-- New-vacancy counts by region: every Region sheet of a new-vacancies workbook, one row per series row and
-- non-blank period header.
WITH files AS (
  SELECT path FROM file_ledger WHERE path IS NOT NULL AND dataset = 'total_vacancies'
), sheets AS (
  SELECT DISTINCT r.path, r.sheet_idx, r.cells AS h
  FROM sheet_rows r JOIN files USING (path)
  WHERE r.row_idx = 0 AND lower(trim(r.sheet_name)) = 'region'
), periods AS (
  SELECT path, sheet_idx, col_idx,
    CASE WHEN h[col_idx + 1].ts IS NOT NULL THEN strftime(h[col_idx + 1].ts, '%b %Y')
         WHEN h[col_idx + 1].text IS NOT NULL THEN regexp_replace(h[col_idx + 1].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
         WHEN h[col_idx + 1].num IS NOT NULL THEN CASE WHEN h[col_idx + 1].num = floor(h[col_idx + 1].num)
              THEN CAST(CAST(h[col_idx + 1].num AS BIGINT) AS VARCHAR) ELSE CAST(h[col_idx + 1].num AS VARCHAR) END
         ELSE '' END AS period
  FROM (SELECT path, sheet_idx, h, unnest(generate_series(4, len(h) - 1)) AS col_idx FROM sheets)
), body AS (
  SELECT path, sheet_idx, row_idx, cells,
    list_transform(cells, lambda c: CASE
      WHEN c.text IS NOT NULL THEN regexp_replace(c.text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
      WHEN c.num IS NOT NULL THEN CASE WHEN c.num = floor(c.num) THEN CAST(CAST(c.num AS BIGINT) AS VARCHAR)
                                       ELSE CAST(c.num AS VARCHAR) END
      WHEN c.ts IS NOT NULL THEN strftime(c.ts, '%Y-%m-%d %H:%M:%S')
      ELSE '' END) AS texts
  FROM (SELECT DISTINCT path, sheet_idx, row_idx, cells FROM sheet_rows WHERE row_idx > 0)
), series AS (
  SELECT b.path, b.sheet_idx, b.row_idx, b.cells,
    CASE WHEN isnan(b.cells[1].num) THEN NULL ELSE CAST(trunc(b.cells[1].num) AS INTEGER) END AS level,
    coalesce(b.texts[2], '') AS geo_area,
    CASE lower(coalesce(b.texts[3], ''))
      WHEN 'national' THEN 'national' WHEN 'state' THEN 'state' WHEN 'sa4' THEN 'sa4' WHEN 'sa4 sub' THEN 'sa4_sub'
      ELSE '' END AS geo_type,
    coalesce(b.texts[4], '') AS parent_geo
  FROM body b JOIN (SELECT DISTINCT path, sheet_idx FROM sheets) s USING (path, sheet_idx)
)
SELECT s.path, s.sheet_idx, s.row_idx, p.col_idx, 'region' AS dimension_type, s.level, s.geo_area, s.geo_type,
       s.parent_geo, '' AS anzsco_code, '' AS anzsco_title, p.period,
       CASE WHEN isnan(s.cells[p.col_idx + 1].num) THEN NULL ELSE s.cells[p.col_idx + 1].num END AS value
FROM series s JOIN periods p USING (path, sheet_idx)
WHERE p.period <> '' AND s.geo_area <> '' AND lower(s.geo_area) <> 'nan'
