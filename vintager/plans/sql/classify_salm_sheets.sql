-- Measure, geography and smoothing of every small-area sheet from its lower-cased name.
WITH sheets AS (
  SELECT DISTINCT r.path, r.sheet_idx, r.sheet_name, lower(r.sheet_name) AS n
  FROM sheet_rows r
  JOIN (SELECT path FROM file_ledger WHERE path IS NOT NULL AND starts_with(dataset, 'salm')) f USING (path)
)
SELECT path, sheet_idx, sheet_name,
  CASE
    WHEN contains(n, 'unemployment rate') THEN 'unemployment_rate'
    WHEN contains(n, 'labour force') THEN 'labour_force'
    WHEN regexp_matches(n, 'unemployed persons?') THEN 'unemployed_persons'
    WHEN regexp_matches(n, '(sa2|lga).*\bunemploy(ment|ed)\b') THEN 'unemployed_persons'
    ELSE '' END AS measure,
  CASE WHEN contains(n, 'sa2') THEN 'sa2' WHEN contains(n, 'lga') THEN 'lga' ELSE '' END AS geo_type,
  NOT contains(n, 'unsmoothed') AS smoothed
FROM sheets
