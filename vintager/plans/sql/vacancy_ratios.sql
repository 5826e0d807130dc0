-- Vacancies against the labour force, by occupation, area and the months that both tables have.
WITH areas(name, code) AS (VALUES
  ('New South Wales', 'NSW'), ('Victoria', 'VIC'), ('Queensland', 'QLD'), ('South Australia', 'SA'),
  ('Western Australia', 'WA'), ('Tasmania', 'TAS'), ('Northern Territory', 'NT'), ('Australian Capital Territory', 'ACT')
), advertised AS (
  SELECT anzsco_code, CASE geo_area WHEN 'AUST' THEN 'AUS' ELSE geo_area END AS geo_code, period, value
  FROM ({ivi_latest})
  WHERE file_type = 'anzsco2_state' AND index_type = 'seasonally_adjusted' AND value IS NOT NULL
    AND (geo_area IN ('AUST', 'AUS') OR geo_area IN (SELECT code FROM areas))
  QUALIFY row_number() OVER (PARTITION BY anzsco_code, geo_code, period ORDER BY geo_area = 'AUST' DESC) = 1
), employed AS (
  SELECT l.code, CASE file_type WHEN 'national_occupation' THEN 'AUS' ELSE a.code END AS geo_code, period, value
  FROM ({lft_latest}) l LEFT JOIN areas a ON a.name = l.geo_area
  WHERE file_type IN ('national_occupation', 'state_occupation') AND value IS NOT NULL
)
SELECT anzsco_code, v.geo_code, v.period, v.value, e.value, CASE WHEN e.value <> 0 THEN v.value / e.value END
FROM advertised v JOIN employed e ON e.code = anzsco_code AND e.geo_code = v.geo_code AND e.period = v.period
