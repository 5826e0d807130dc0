-- Seasonally adjusted vacancies by major occupation for Australia and the states as monthly observations;
-- rows mapping to one key keep the latest revision, then the smaller file type.
WITH latest AS (
  SELECT f.*, l.downloaded_at, l.fetch_id,
    row_number() OVER (PARTITION BY anzsco_code, geo_area, skill_level, period, index_type, file_type
                       ORDER BY l.downloaded_at DESC, l.fetch_id DESC, sheet_idx DESC, row_idx DESC, col_idx DESC) AS r
  FROM ({ivi_facts}) f JOIN file_ledger l USING (path)
), metrics(code, metric) AS (
  VALUES ('1', 'labour_vac_managers'), ('2', 'labour_vac_professionals'), ('3', 'labour_vac_technicians_trades'),
         ('4', 'labour_vac_community_personal'), ('5', 'labour_vac_clerical_admin'), ('6', 'labour_vac_sales'),
         ('7', 'labour_vac_machinery_drivers'), ('8', 'labour_vac_labourers')
), areas(area, geo_code, geo_type, geo_name) AS (
  VALUES ('AUST', 'AUS', 'australia', 'Australia'), ('AUS', 'AUS', 'australia', 'Australia'),
         ('NSW', 'NSW', 'state', 'New South Wales'), ('VIC', 'VIC', 'state', 'Victoria'),
         ('QLD', 'QLD', 'state', 'Queensland'), ('SA', 'SA', 'state', 'South Australia'),
         ('WA', 'WA', 'state', 'Western Australia'), ('TAS', 'TAS', 'state', 'Tasmania'),
         ('NT', 'NT', 'state', 'Northern Territory'), ('ACT', 'ACT', 'state', 'Australian Capital Territory')
), months(word, m) AS (
  VALUES ('Jan', 1), ('Feb', 2), ('Mar', 3), ('Apr', 4), ('May', 5), ('Jun', 6), ('Jul', 7), ('Aug', 8),
         ('Sep', 9), ('Oct', 10), ('Nov', 11), ('Dec', 12),
         ('January', 1), ('February', 2), ('March', 3), ('April', 4), ('June', 6), ('July', 7), ('August', 8),
         ('September', 9), ('October', 10), ('November', 11), ('December', 12)
), picked AS (
  SELECT x.* EXCLUDE (geo_type), mt.metric, a.geo_code, a.geo_type, a.geo_name,
    string_split_regex(regexp_replace(x.period, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[\s\x{00A0}]+') AS t
  FROM latest x JOIN metrics mt ON mt.code = x.anzsco_code JOIN areas a ON a.area = x.geo_area
  WHERE x.r = 1 AND x.index_type = 'seasonally_adjusted' AND x.value IS NOT NULL
), monthly AS (
  SELECT p.*, p.t[2] || '-' || lpad(CAST(mo.m AS VARCHAR), 2, '0') AS month, mo.m
  FROM picked p JOIN months mo ON mo.word = p.t[1]
  WHERE len(p.t) = 2 AND regexp_full_match(p.t[2], '[0-9]+')
), keyed AS (
  SELECT *, row_number() OVER (PARTITION BY metric, geo_type, geo_code, month
                               ORDER BY downloaded_at DESC, fetch_id DESC, sheet_idx DESC, row_idx DESC,
                                        col_idx DESC, file_type) AS k
  FROM monthly
)
SELECT 'jsa_labour' AS source_dataset, 'labour' AS topic, metric, geo_type, geo_code, month AS period, geo_name,
       last_day(make_date(CAST(t[2] AS INTEGER), m, 1)) AS period_date, CAST(value AS DECIMAL(38, 12)) AS value,
       'vacancies' AS unit
FROM keyed WHERE k = 1
