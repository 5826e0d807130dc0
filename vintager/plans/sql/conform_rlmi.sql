-- Regional indicators and ratings as monthly SA4 observations, the rating standing in for a missing value; when
-- two period labels map to one month, the latest revision wins.
WITH facts AS (
  SELECT path, 0 AS role_order, row_idx, 0 AS col_idx, sa4_code, measure, period, sa4_name, value, rating_value
  FROM ({rlmi_snapshot_facts})
  UNION ALL
  SELECT path, 1 AS role_order, row_idx, col_idx, sa4_code, measure, period, sa4_name, value, rating_value
  FROM ({rlmi_history_facts})
), latest AS (
  SELECT f.*, l.downloaded_at, l.fetch_id,
    row_number() OVER (PARTITION BY sa4_code, measure, period
                       ORDER BY l.downloaded_at DESC, l.fetch_id DESC, role_order DESC, row_idx DESC, col_idx DESC) AS r
  FROM facts f JOIN file_ledger l USING (path)
), metrics(measure, metric, unit) AS (
  VALUES ('unemployment_rate', 'labour_rlmi_unemployment_rate', 'percent'),
         ('underemployment_rate', 'labour_rlmi_underemployment_rate', 'percent'),
         ('job_vacancy_rate', 'labour_rlmi_job_vacancy_rate', 'percent'),
         ('skill_underutilisation_rate', 'labour_rlmi_skill_underutil', 'percent'),
         ('working_age_employment_rate', 'labour_rlmi_wae_rate', 'percent'),
         ('overall_rating', 'labour_rlmi_overall_rating', 'rating')
), months(word, m) AS (
  VALUES ('Jan', 1), ('Feb', 2), ('Mar', 3), ('Apr', 4), ('May', 5), ('Jun', 6), ('Jul', 7), ('Aug', 8),
         ('Sep', 9), ('Oct', 10), ('Nov', 11), ('Dec', 12),
         ('January', 1), ('February', 2), ('March', 3), ('April', 4), ('June', 6), ('July', 7), ('August', 8),
         ('September', 9), ('October', 10), ('November', 11), ('December', 12)
), parsed AS (
  SELECT x.*, mt.metric, mt.unit, coalesce(x.value, CAST(x.rating_value AS DOUBLE)) AS v,
    string_split_regex(regexp_replace(x.period, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[\s\x{00A0}]+') AS t
  FROM latest x JOIN metrics mt USING (measure)
  WHERE x.r = 1
), monthly AS (
  SELECT p.*, p.t[2] || '-' || lpad(CAST(mo.m AS VARCHAR), 2, '0') AS month, mo.m
  FROM parsed p JOIN months mo ON mo.word = p.t[1]
  WHERE len(p.t) = 2 AND regexp_full_match(p.t[2], '[0-9]+') AND p.v IS NOT NULL
), keyed AS (
  SELECT *, row_number() OVER (PARTITION BY metric, sa4_code, month
                               ORDER BY downloaded_at DESC, fetch_id DESC, role_order DESC, row_idx DESC,
                                        col_idx DESC) AS k
  FROM monthly
)
SELECT 'jsa_labour' AS source_dataset, 'labour' AS topic, metric, 'sa4' AS geo_type, sa4_code AS geo_code,
       month AS period, sa4_name AS geo_name, last_day(make_date(CAST(t[2] AS INTEGER), m, 1)) AS period_date,
       CAST(v AS DECIMAL(38, 12)) AS value, unit
FROM keyed WHERE k = 1
