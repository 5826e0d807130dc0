-- Labour force trending series: the Table_2 sheet of each trend workbook, one row per series row and
-- non-blank period header. State files carry the state in column 0 and shift the rest right by one.
WITH files AS (
  SELECT path, lower(filename) AS n FROM file_ledger WHERE path IS NOT NULL AND dataset = 'labour_force_trending'
), typed AS (
  SELECT path,
    CASE WHEN contains(n, 'national_industry') THEN 'national_industry'
         WHEN contains(n, 'national_occupation') THEN 'national_occupation'
         WHEN contains(n, 'state_industry') THEN 'state_industry'
         WHEN contains(n, 'state_occupation') THEN 'state_occupation'
         ELSE '' END AS file_type
  FROM files
), data_sheet AS (
  SELECT r.path, min(r.sheet_idx) AS sheet_idx
  FROM sheet_rows r JOIN files USING (path)
  WHERE lower(trim(r.sheet_name)) = 'table_2'
  GROUP BY r.path
), found AS (
  SELECT r.path, r.sheet_idx, min(r.row_idx) AS header_row
  FROM sheet_rows r JOIN data_sheet USING (path, sheet_idx)
  WHERE r.row_idx < 15 AND list_bool_or(list_transform(r.cells, lambda c: coalesce(contains(c.text, 'Code'), false)))
  GROUP BY r.path, r.sheet_idx
), sheets AS (
  SELECT d.path, d.sheet_idx, t.file_type,
    CASE WHEN starts_with(t.file_type, 'national') THEN 'national' WHEN starts_with(t.file_type, 'state') THEN 'state'
         ELSE '' END AS geo_type,
    CASE WHEN starts_with(t.file_type, 'state') THEN 1 ELSE 0 END AS shift,
    coalesce(f.header_row, 7) AS header_row
  FROM data_sheet d JOIN typed t USING (path) LEFT JOIN found f USING (path, sheet_idx)
), headers AS (
  SELECT DISTINCT s.*, r.cells AS h
  FROM sheets s JOIN sheet_rows r ON r.path = s.path AND r.sheet_idx = s.sheet_idx AND r.row_idx = s.header_row
), periods AS (
  SELECT path, sheet_idx, col_idx,
    CASE WHEN h[col_idx + 1].ts IS NOT NULL THEN strftime(h[col_idx + 1].ts, '%b %Y')
         WHEN h[col_idx + 1].text IS NOT NULL THEN regexp_replace(h[col_idx + 1].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
         WHEN h[col_idx + 1].num IS NOT NULL THEN CASE WHEN h[col_idx + 1].num = floor(h[col_idx + 1].num)
              THEN CAST(CAST(h[col_idx + 1].num AS BIGINT) AS VARCHAR) ELSE CAST(h[col_idx + 1].num AS VARCHAR) END
         ELSE '' END AS period
  FROM (SELECT path, sheet_idx, h, unnest(generate_series(5 + shift, len(h) - 1)) AS col_idx FROM headers)
), body AS (
  SELECT b.path, b.sheet_idx, b.row_idx, b.cells, s.file_type, s.geo_type, s.shift,
    list_transform(b.cells, lambda c: CASE
      WHEN c.text IS NOT NULL THEN regexp_replace(c.text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
      WHEN c.num IS NOT NULL THEN CASE WHEN c.num = floor(c.num) THEN CAST(CAST(c.num AS BIGINT) AS VARCHAR)
                                       ELSE CAST(c.num AS VARCHAR) END
      WHEN c.ts IS NOT NULL THEN strftime(c.ts, '%Y-%m-%d %H:%M:%S')
      ELSE NULL END) AS texts
  FROM (SELECT DISTINCT path, sheet_idx, row_idx, cells FROM sheet_rows) b
  JOIN sheets s ON s.path = b.path AND s.sheet_idx = b.sheet_idx AND b.row_idx > s.header_row
), series AS (
  SELECT path, sheet_idx, row_idx, cells, file_type, geo_type, shift,
    CASE WHEN cells[3 + shift].text IS NOT NULL
           THEN regexp_replace(cells[3 + shift].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
         WHEN cells[3 + shift].num IS NOT NULL AND NOT isnan(cells[3 + shift].num)
           THEN CAST(CAST(trunc(cells[3 + shift].num) AS BIGINT) AS VARCHAR)
         WHEN cells[3 + shift].ts IS NOT NULL THEN strftime(cells[3 + shift].ts, '%Y-%m-%d')
         ELSE '' END AS code,
    CASE WHEN shift = 1 THEN coalesce(texts[1], '') ELSE '' END AS geo_area,
    coalesce(CASE WHEN isnan(cells[1 + shift].num) THEN NULL ELSE CAST(trunc(cells[1 + shift].num) AS INTEGER) END, 0)
      AS level,
    coalesce(texts[4 + shift], '') AS title,
    CASE WHEN coalesce(texts[5 + shift], '') IN ('', '-') THEN '' ELSE texts[5 + shift] END AS parent_code
  FROM body
)
SELECT s.path, s.row_idx, p.col_idx, s.file_type, s.code, s.geo_area, s.geo_type, s.level, s.title,
       s.parent_code, p.period,
       CASE WHEN isnan(s.cells[p.col_idx + 1].num) THEN NULL ELSE s.cells[p.col_idx + 1].num END AS value
FROM series s JOIN periods p USING (path, sheet_idx)
WHERE p.period <> '' AND s.code <> '' AND s.code <> 'nan'
