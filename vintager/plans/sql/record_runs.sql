-- One row per run from its (de-duplicated) start event and latest finish event.
WITH ev AS (SELECT DISTINCT * FROM run_events),
s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY "at", event_id) AS rn
                 FROM ev WHERE kind = 'start') WHERE rn = 1
),
f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY "at" DESC, event_id DESC) AS rn
                 FROM ev WHERE kind = 'finish') WHERE rn = 1
),
ids AS (SELECT DISTINCT run_id FROM ev)
SELECT ids.run_id, s."at" AS started_at, f."at" AS completed_at, s.mode,
       coalesce(f.status, 'running') AS status, f.files_downloaded, f.records_loaded,
       CASE WHEN f.run_id IS NOT NULL AND f.notes IS NOT NULL THEN f.notes ELSE s.notes END AS notes
FROM ids LEFT JOIN s USING (run_id) LEFT JOIN f USING (run_id)
