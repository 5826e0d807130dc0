-- Per scrape run: ledger rows, landed, skipped, failed, loaded files and decoded rows.
WITH decoded AS (SELECT path, count(*) AS n FROM sheet_rows GROUP BY path)
SELECT l.scrape_run_id,
  count(*) AS files_total,
  count(l.path) AS files_landed,
  count(*) FILTER (WHERE l.skipped) AS files_skipped,
  count(l.error) AS files_failed,
  count(d.n) AS files_loaded,
  coalesce(sum(d.n), 0)::BIGINT AS rows_decoded
FROM file_ledger l LEFT JOIN decoded d USING (path)
GROUP BY l.scrape_run_id
