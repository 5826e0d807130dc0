-- Unsmoothed small-area estimates: the first sheet of each file, one row per series row with a known item
-- and a code, and per non-blank period header.
WITH files AS (
  SELECT path, lower(filename) AS fname FROM file_ledger WHERE path IS NOT NULL AND dataset = 'salm_unsmoothed'
), sheets AS (
  SELECT DISTINCT r.path, r.sheet_idx, r.cells AS h, f.fname
  FROM sheet_rows r JOIN files f USING (path) WHERE r.row_idx = 2 AND r.sheet_idx = 0
), geo AS (
  SELECT path, sheet_idx, h,
    CASE WHEN contains(hdr, 'lga') THEN 'lga' WHEN contains(hdr, 'sa2') THEN 'sa2'
         WHEN contains(fname, 'lga') THEN 'lga' ELSE 'sa2' END AS geo_type
  FROM (SELECT *, lower(concat_ws(' ',
          coalesce(regexp_replace(h[1].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), ''),
          coalesce(regexp_replace(h[2].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), ''),
          coalesce(regexp_replace(h[3].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), ''))) AS hdr FROM sheets)
), periods AS (
  SELECT path, sheet_idx, col_idx,
    CASE WHEN h[col_idx + 1].ts IS NOT NULL THEN strftime(h[col_idx + 1].ts, '%b %Y')
         WHEN h[col_idx + 1].text IS NOT NULL THEN regexp_replace(h[col_idx + 1].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
         WHEN h[col_idx + 1].num IS NOT NULL THEN CASE WHEN h[col_idx + 1].num = floor(h[col_idx + 1].num)
              THEN CAST(CAST(h[col_idx + 1].num AS BIGINT) AS VARCHAR) ELSE CAST(h[col_idx + 1].num AS VARCHAR) END
         ELSE '' END AS period
  FROM (SELECT path, sheet_idx, h, unnest(generate_series(3, len(h) - 1)) AS col_idx FROM geo)
), body AS (
  SELECT b.path, b.sheet_idx, b.row_idx, b.cells, g.geo_type,
    lower(coalesce(regexp_replace(b.cells[1].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '')) AS item,
    coalesce(CASE WHEN b.cells[2].text IS NOT NULL
                    THEN regexp_replace(b.cells[2].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
                  WHEN b.cells[2].num IS NOT NULL THEN CASE WHEN b.cells[2].num = floor(b.cells[2].num)
                    THEN CAST(CAST(b.cells[2].num AS BIGINT) AS VARCHAR) ELSE CAST(b.cells[2].num AS VARCHAR) END
             END, '') AS geo_name,
    CASE WHEN b.cells[3].text IS NOT NULL THEN regexp_replace(b.cells[3].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
         WHEN b.cells[3].num IS NOT NULL AND NOT isnan(b.cells[3].num)
           THEN CAST(CAST(trunc(b.cells[3].num) AS BIGINT) AS VARCHAR)
         WHEN b.cells[3].ts IS NOT NULL THEN strftime(b.cells[3].ts, '%Y-%m-%d')
         ELSE '' END AS geo_code
  FROM (SELECT DISTINCT path, sheet_idx, row_idx, cells FROM sheet_rows WHERE row_idx > 2 AND sheet_idx = 0) b
  JOIN geo g USING (path, sheet_idx)
), series AS (
  SELECT *, CASE WHEN contains(item, 'unemployment rate') THEN 'unemployment_rate'
                 WHEN contains(item, 'unemployment (persons)') THEN 'unemployed_persons'
                 WHEN contains(item, 'labour force (persons)') THEN 'labour_force'
                 ELSE '' END AS measure
  FROM body
)
SELECT s.path, s.row_idx, p.col_idx, s.geo_code, s.geo_type, s.geo_name, s.measure, p.period, false AS smoothed,
       CASE WHEN isnan(s.cells[p.col_idx + 1].num) THEN NULL ELSE s.cells[p.col_idx + 1].num END AS value
FROM series s JOIN periods p USING (path, sheet_idx)
WHERE p.period <> '' AND s.measure <> '' AND s.geo_code <> ''
