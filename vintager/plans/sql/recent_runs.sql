-- The ten most recently started runs, newest first.
WITH ev AS (SELECT DISTINCT * FROM run_events),
s AS (
  SELECT run_id, "at" FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY "at", event_id) AS rn
                          FROM ev WHERE kind = 'start') WHERE rn = 1
),
f AS (
  SELECT run_id, status FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY "at" DESC, event_id DESC) AS rn
                              FROM ev WHERE kind = 'finish') WHERE rn = 1
)
SELECT rank, run_id, started_at, status FROM (
  SELECT row_number() OVER (ORDER BY s."at" DESC, s.run_id DESC)::INTEGER AS rank, s.run_id, s."at" AS started_at,
         coalesce(f.status, 'running') AS status
  FROM s LEFT JOIN f USING (run_id)
) WHERE rank <= 10
