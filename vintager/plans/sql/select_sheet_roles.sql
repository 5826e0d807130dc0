-- The sheet playing each role in ratings, new-vacancies and trending workbooks; lowest sheet index per role.
WITH sheets AS (
  SELECT DISTINCT r.path, f.dataset, r.sheet_idx, r.sheet_name, lower(trim(r.sheet_name)) AS n
  FROM sheet_rows r
  JOIN (SELECT path, dataset FROM file_ledger WHERE path IS NOT NULL
        AND dataset IN ('rlmi', 'total_vacancies', 'labour_force_trending')) f USING (path)
), named AS (
  SELECT path, sheet_idx, sheet_name,
    CASE
      WHEN dataset = 'rlmi' AND (contains(n, 'historical') OR contains(n, 'timeseries')) THEN 'history'
      WHEN dataset = 'rlmi' AND n = 'contents' THEN 'notes'
      WHEN dataset = 'total_vacancies' AND n IN ('region', 'occupation', 'notes') THEN n
      WHEN dataset = 'labour_force_trending' AND n = 'table_2' THEN 'data'
      WHEN dataset = 'labour_force_trending' AND n = 'contents' THEN 'notes'
    END AS role
  FROM sheets
), firsts AS (
  SELECT path, role, arg_min(sheet_idx, sheet_idx) AS sheet_idx, arg_min(sheet_name, sheet_idx) AS sheet_name
  FROM named WHERE role IS NOT NULL GROUP BY path, role
), snapshot AS (
  SELECT s.path, 'snapshot' AS role, arg_min(s.sheet_idx, s.sheet_idx) AS sheet_idx,
         arg_min(s.sheet_name, s.sheet_idx) AS sheet_name
  FROM sheets s LEFT JOIN firsts h ON h.path = s.path AND h.role = 'history'
  WHERE s.dataset = 'rlmi' AND s.n <> 'contents' AND (h.sheet_idx IS NULL OR s.sheet_idx <> h.sheet_idx)
  GROUP BY s.path
)
SELECT path, role, sheet_idx, sheet_name FROM firsts
UNION ALL
SELECT path, role, sheet_idx, sheet_name FROM snapshot
