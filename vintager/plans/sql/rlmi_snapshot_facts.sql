-- Ratings snapshot: per area row before the footnotes, ten indicator rows in column order and, for a rated
-- area, an overall rating row carrying the first indicator's period.
WITH files AS (
  SELECT path FROM file_ledger WHERE path IS NOT NULL AND dataset = 'rlmi'
), sheets AS (
  SELECT DISTINCT r.path, r.sheet_idx, lower(trim(r.sheet_name)) AS n FROM sheet_rows r JOIN files USING (path)
), history AS (
  SELECT path, min(sheet_idx) AS h FROM sheets WHERE contains(n, 'historical') OR contains(n, 'timeseries') GROUP BY path
), snapshot AS (
  SELECT s.path, min(s.sheet_idx) AS sheet_idx
  FROM sheets s LEFT JOIN history h USING (path)
  WHERE s.n <> 'contents' AND (h.h IS NULL OR s.sheet_idx <> h.h)
  GROUP BY s.path
), rows AS (
  SELECT DISTINCT r.path, r.sheet_idx, r.row_idx, r.cells FROM sheet_rows r JOIN snapshot USING (path, sheet_idx)
), period_row AS (
  SELECT DISTINCT path, sheet_idx,
    list_transform(cells, lambda c: CASE
      WHEN c.ts IS NOT NULL THEN strftime(c.ts, '%b %Y')
      WHEN c.text IS NOT NULL THEN regexp_replace(c.text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
      WHEN c.num IS NOT NULL THEN CASE WHEN c.num = floor(c.num) THEN CAST(CAST(c.num AS BIGINT) AS VARCHAR)
                                       ELSE CAST(c.num AS VARCHAR) END
      ELSE '' END) AS periods
  FROM rows WHERE row_idx = 7
), blanks AS (
  SELECT path, sheet_idx, row_idx, cells,
    list_transform(cells, lambda c: c.num IS NULL AND c.ts IS NULL
      AND coalesce(regexp_replace(c.text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') = '') AS blank
  FROM rows WHERE row_idx >= 9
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
    regexp_replace(regexp_replace(regexp_replace(coalesce(
      CASE WHEN b.cells[2].text IS NOT NULL THEN b.cells[2].text
           WHEN b.cells[2].num IS NOT NULL THEN CASE WHEN b.cells[2].num = floor(b.cells[2].num)
                THEN CAST(CAST(b.cells[2].num AS BIGINT) AS VARCHAR) ELSE CAST(b.cells[2].num AS VARCHAR) END
      END, ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[0-9]+$', ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
      AS sa4_name
  FROM blanks b LEFT JOIN footnote f USING (path, sheet_idx)
  WHERE f.cut IS NULL OR b.row_idx < f.cut
), kept AS (
  SELECT a.*, coalesce(p.periods, []) AS periods FROM areas a LEFT JOIN period_row p USING (path, sheet_idx)
  WHERE a.sa4_code <> '' OR a.sa4_name <> ''
)
SELECT k.path, k.row_idx, k.sa4_code, k.sa4_name, CASE WHEN k.sa4_code <> '' THEN 'sa4' ELSE 'aggregate' END AS geo_type,
       k.ind.measure AS measure, coalesce(k.periods[k.ind.pos + 4], '') AS period,
       CASE WHEN isnan(k.cells[k.ind.pos + 4].num) THEN NULL ELSE k.cells[k.ind.pos + 4].num END AS value,
       CAST(NULL AS INTEGER) AS rating_value, '' AS rating_text, 'snapshot' AS data_source
FROM (
  -- The ten indicators in sheet column order (columns 3 to 12).
  SELECT *, unnest([
    {'pos': 0, 'measure': 'working_age_employment_rate'}, {'pos': 1, 'measure': 'unemployment_rate'},
    {'pos': 2, 'measure': 'prop_jobseeker_income_support'}, {'pos': 3, 'measure': 'prop_jobseeker_2plus_years'},
    {'pos': 4, 'measure': 'job_vacancy_rate'}, {'pos': 5, 'measure': 'job_matching_efficiency_rate'},
    {'pos': 6, 'measure': 'underemployment_rate'}, {'pos': 7, 'measure': 'vacancy_fill_rate'},
    {'pos': 8, 'measure': 'annual_median_income_growth_rate'}, {'pos': 9, 'measure': 'skill_underutilisation_rate'}
  ]) AS ind FROM kept
) k
UNION ALL
SELECT k.path, k.row_idx, k.sa4_code, k.sa4_name, CASE WHEN k.sa4_code <> '' THEN 'sa4' ELSE 'aggregate' END,
       'overall_rating', coalesce(k.periods[4], ''), CAST(NULL AS DOUBLE),
       CASE k.cells[3].text WHEN 'Strong' THEN 1 WHEN 'Above average' THEN 2 WHEN 'Average' THEN 3
            WHEN 'Below average' THEN 4 WHEN 'Poor' THEN 5 END,
       k.cells[3].text, 'snapshot'
FROM kept k
WHERE k.cells[3].text IN ('Strong', 'Above average', 'Average', 'Below average', 'Poor')
