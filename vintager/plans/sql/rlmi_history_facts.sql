-- Quarterly overall ratings per area from the history sheet of each ratings workbook, up to the footnotes.
WITH files AS (
  SELECT path FROM file_ledger WHERE path IS NOT NULL AND dataset = 'rlmi'
), history AS (
  SELECT r.path, min(r.sheet_idx) AS sheet_idx
  FROM sheet_rows r JOIN files USING (path)
  WHERE contains(lower(trim(r.sheet_name)), 'historical') OR contains(lower(trim(r.sheet_name)), 'timeseries')
  GROUP BY r.path
), rows AS (
  SELECT DISTINCT r.path, r.sheet_idx, r.row_idx, r.cells FROM sheet_rows r JOIN history USING (path, sheet_idx)
), headers AS (
  SELECT DISTINCT path, sheet_idx, cells AS h FROM rows WHERE row_idx = 6
), periods AS (
  SELECT path, sheet_idx, col_idx,
    CASE WHEN h[col_idx + 1].ts IS NOT NULL THEN strftime(h[col_idx + 1].ts, '%b %Y')
         WHEN h[col_idx + 1].text IS NOT NULL THEN regexp_replace(h[col_idx + 1].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
         WHEN h[col_idx + 1].num IS NOT NULL THEN CASE WHEN h[col_idx + 1].num = floor(h[col_idx + 1].num)
              THEN CAST(CAST(h[col_idx + 1].num AS BIGINT) AS VARCHAR) ELSE CAST(h[col_idx + 1].num AS VARCHAR) END
         ELSE '' END AS period
  FROM (SELECT path, sheet_idx, h, unnest(generate_series(2, len(h) - 1)) AS col_idx FROM headers)
), blanks AS (
  SELECT path, sheet_idx, row_idx, cells,
    list_transform(cells, lambda c: c.num IS NULL AND c.ts IS NULL
      AND coalesce(regexp_replace(c.text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') = '') AS blank
  FROM rows WHERE row_idx >= 7
), footnote AS (
  SELECT path, sheet_idx, min(row_idx) AS cut
  FROM blanks
  WHERE regexp_matches(cells[1].text, '^[0-9]') AND NOT regexp_matches(cells[1].text, '^[0-9]+$')
    AND coalesce(blank[3], true) AND coalesce(blank[4], true) AND coalesce(blank[5], true)
  GROUP BY path, sheet_idx
), areas AS (
  SELECT b.path, b.sheet_idx, b.row_idx, b.cells,
    CASE WHEN b.cells[1].num IS NOT NULL AND NOT isnan(b.cells[1].num)
           THEN CAST(CAST(trunc(b.cells[1].num) AS BIGINT) AS VARCHAR)
         ELSE coalesce(regexp_replace(b.cells[1].text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') END AS sa4_code,
    regexp_replace(regexp_replace(coalesce(
      CASE WHEN b.cells[2].text IS NOT NULL THEN b.cells[2].text
           WHEN b.cells[2].num IS NOT NULL THEN CASE WHEN b.cells[2].num = floor(b.cells[2].num)
                THEN CAST(CAST(b.cells[2].num AS BIGINT) AS VARCHAR) ELSE CAST(b.cells[2].num AS VARCHAR) END
      END, ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[0-9]+$', '') AS raw_name
  FROM blanks b LEFT JOIN footnote f USING (path, sheet_idx)
  WHERE f.cut IS NULL OR b.row_idx < f.cut
), named AS (
  SELECT *, regexp_replace(raw_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS sa4_name FROM areas
)
SELECT a.path, a.row_idx, p.col_idx, a.sa4_code, a.sa4_name,
       CASE WHEN a.sa4_code <> '' THEN 'sa4' ELSE 'aggregate' END AS geo_type,
       'overall_rating' AS measure, p.period, CAST(NULL AS DOUBLE) AS value,
       CAST(trunc(a.cells[p.col_idx + 1].num) AS INTEGER) AS rating_value,
       CASE CAST(trunc(a.cells[p.col_idx + 1].num) AS INTEGER)
         WHEN 1 THEN 'Strong' WHEN 2 THEN 'Above average' WHEN 3 THEN 'Average' WHEN 4 THEN 'Below average'
         WHEN 5 THEN 'Poor' ELSE '' END AS rating_text,
       'timeseries' AS data_source
FROM named a JOIN periods p USING (path, sheet_idx)
WHERE p.period <> '' AND a.sa4_name <> '' AND a.cells[p.col_idx + 1].num IS NOT NULL
  AND NOT isnan(a.cells[p.col_idx + 1].num)
