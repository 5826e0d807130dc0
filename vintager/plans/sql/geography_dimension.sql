-- Geographies: the eight seeded state codes, then every small-area code and geography not seeded, named from
-- its latest revision.
WITH seeds(geo_code, geo_type, geo_name, state, parent_geo_code) AS (
  VALUES ('1', 'state', 'NSW', 'NSW', ''), ('2', 'state', 'VIC', 'VIC', ''), ('3', 'state', 'QLD', 'QLD', ''),
         ('4', 'state', 'SA', 'SA', ''), ('5', 'state', 'WA', 'WA', ''), ('6', 'state', 'TAS', 'TAS', ''),
         ('7', 'state', 'NT', 'NT', ''), ('8', 'state', 'ACT', 'ACT', '')
), facts AS (
  SELECT path, sheet_idx, row_idx, col_idx, geo_code, geo_type, geo_name FROM ({salm_smoothed_facts})
  UNION ALL
  SELECT path, 0 AS sheet_idx, row_idx, col_idx, geo_code, geo_type, geo_name FROM ({salm_unsmoothed_facts})
), ranked AS (
  SELECT f.geo_code, f.geo_type, f.geo_name,
    row_number() OVER (PARTITION BY f.geo_code, f.geo_type
                       ORDER BY l.downloaded_at DESC, l.fetch_id DESC, f.sheet_idx DESC, f.row_idx DESC,
                                f.col_idx DESC) AS r
  FROM facts f JOIN file_ledger l USING (path)
)
SELECT * FROM seeds
UNION ALL
SELECT r.geo_code, r.geo_type, r.geo_name, '' AS state, '' AS parent_geo_code
FROM ranked r WHERE r.r = 1
  AND NOT EXISTS (SELECT 1 FROM seeds s WHERE s.geo_code = r.geo_code AND s.geo_type = r.geo_type)
