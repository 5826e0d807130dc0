-- Every vacancy-index data sheet unpivoted: one row per series row and non-blank period header.
WITH files AS (
  SELECT path, lower(filename) AS n FROM file_ledger WHERE path IS NOT NULL AND dataset = 'ivi'
), typed AS (
  SELECT path, CASE
      WHEN contains(n, 'anzsco4') AND contains(n, 'remoteness') THEN 'anzsco4_remoteness'
      WHEN contains(n, 'anzsco4') THEN 'anzsco4_state'
      WHEN contains(n, 'skill_level') AND contains(n, 'remoteness') THEN 'skill_level_remoteness'
      WHEN contains(n, 'skill_level') AND contains(n, 'gccsa') THEN 'skill_level_gccsa'
      WHEN contains(n, 'skill_level') AND contains(n, 'region') THEN 'skill_level_region'
      WHEN contains(n, 'skill_level') THEN 'skill_level_state'
      WHEN contains(n, 'anzsco2') AND contains(n, 'gccsa') THEN 'anzsco2_gccsa'
      WHEN contains(n, 'anzsco2') AND contains(n, 'region') THEN 'anzsco2_region'
      WHEN contains(n, 'anzsco2') THEN 'anzsco2_state'
      ELSE '' END AS file_type
  FROM files
), layout(file_type, code_pos, title_pos, area_pos, skill_pos, first_pos, geo_type) AS (
  VALUES ('anzsco4_state', 0, 1, 2, NULL, 3, 'state'),
         ('anzsco2_state', 1, 2, 3, NULL, 4, 'state'),
         ('skill_level_state', NULL, 1, 2, 3, 4, 'state'),
         ('skill_level_remoteness', NULL, 1, 2, 3, 4, 'remoteness'),
         ('skill_level_gccsa', NULL, 1, 2, 3, 4, 'gccsa'),
         ('skill_level_region', NULL, 1, 2, 3, 4, 'region'),
         ('anzsco4_remoteness', 1, 2, 3, NULL, 4, 'remoteness'),
         ('anzsco2_gccsa', 5, 6, 2, NULL, 7, 'gccsa'),
         ('anzsco2_region', 3, 4, 2, NULL, 5, 'ivi_region')
), headers AS (
  SELECT DISTINCT path, sheet_idx, sheet_name, cells AS h FROM sheet_rows WHERE row_idx = 0
), sheets AS (
  SELECT h.path, h.sheet_idx, h.h, t.file_type, l.*,
    CASE
      WHEN lower(trim(h.sheet_name)) IN ('seasonally adjusted', 'seasonally adjusted index', 'trend', 'trend index', 'averaged', 'indexed',
           'jsa remoteness', 'jsa northern australia')
        THEN replace(lower(trim(h.sheet_name)), ' ', '_')
      WHEN contains(replace(lower(h.sheet_name), ' ', ''), '4digit3monthaverage') THEN 'three_month_average'
      ELSE '' END AS index_type
  FROM headers h JOIN typed t USING (path) JOIN layout l ON l.file_type = t.file_type
), periods AS (
  SELECT path, sheet_idx, col_idx,
    CASE WHEN h[col_idx + 1].ts IS NOT NULL THEN strftime(h[col_idx + 1].ts, '%b %Y')
         WHEN h[col_idx + 1].text IS NOT NULL THEN regexp_replace(h[col_idx + 1].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
         WHEN h[col_idx + 1].num IS NOT NULL THEN CASE WHEN h[col_idx + 1].num = floor(h[col_idx + 1].num)
              THEN CAST(CAST(h[col_idx + 1].num AS BIGINT) AS VARCHAR) ELSE CAST(h[col_idx + 1].num AS VARCHAR) END
         ELSE '' END AS period
  FROM (SELECT path, sheet_idx, h, unnest(generate_series(first_pos, len(h) - 1)) AS col_idx FROM sheets WHERE index_type <> '')
), body AS (
  SELECT path, sheet_idx, row_idx, cells,
    list_transform(cells, lambda c: CASE
      WHEN c.text IS NOT NULL THEN regexp_replace(c.text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
      WHEN c.num IS NOT NULL THEN CASE WHEN c.num = floor(c.num) THEN CAST(CAST(c.num AS BIGINT) AS VARCHAR)
                                       ELSE CAST(c.num AS VARCHAR) END
      WHEN c.ts IS NOT NULL THEN strftime(c.ts, '%Y-%m-%d %H:%M:%S')
      ELSE NULL END) AS texts
  FROM (SELECT DISTINCT path, sheet_idx, row_idx, cells FROM sheet_rows WHERE row_idx > 0)
), idents AS (
  SELECT b.path, b.sheet_idx, b.row_idx, b.cells, s.file_type, s.index_type, s.geo_type,
    list_transform([s.code_pos, s.title_pos, s.area_pos, s.skill_pos], lambda p:
      CASE WHEN p IS NULL THEN ''
           WHEN b.texts[p + 1] IS NULL OR b.texts[p + 1] IN ('', '-', '..') OR lower(b.texts[p + 1]) = 'nan' THEN ''
           ELSE b.texts[p + 1] END) AS ids
  FROM body b JOIN sheets s USING (path, sheet_idx) WHERE s.index_type <> ''
), series AS (
  SELECT *, ids[1] AS anzsco_code, ids[2] AS anzsco_title, ids[3] AS geo_area, ids[4] AS skill_level FROM idents
  WHERE (CASE WHEN starts_with(file_type, 'skill_level') THEN ids[2] ELSE ids[1] END) <> ''
)
SELECT s.path, s.sheet_idx, s.row_idx, p.col_idx, s.file_type, s.index_type, s.anzsco_code, s.anzsco_title,
       s.geo_area, s.geo_type, s.skill_level, p.period,
       CASE WHEN isnan(s.cells[p.col_idx + 1].num) THEN NULL ELSE s.cells[p.col_idx + 1].num END AS value
FROM series s JOIN periods p USING (path, sheet_idx)
WHERE p.period <> ''
