-- run log: one row per run folded from its events
WITH e AS (
  SELECT *, CASE WHEN upper(trim(status)) = 'RUNNING' THEN 'RUNNING' WHEN upper(trim(status)) = 'SUCCESS' THEN 'SUCCESS'
                 WHEN upper(trim(status)) IN ('FAILED', 'ERROR') THEN 'FAILED' END AS st
  FROM run_events
), ends AS (
  SELECT run_id, st, ts, error_message,
    row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, (st = 'FAILED') DESC, st DESC, error_message DESC NULLS LAST) AS rn
  FROM e WHERE st IN ('SUCCESS', 'FAILED')
), runs AS (
  SELECT run_id, min(job) AS job, min(ts) FILTER (WHERE st = 'RUNNING') AS started_at FROM e GROUP BY run_id
)
SELECT r.run_id, r.job, coalesce(x.st, 'RUNNING') AS status, r.started_at, x.ts AS ended_at,
  CASE WHEN x.st = 'FAILED' AND NOT regexp_matches(coalesce(x.error_message, ''), '^[\s\p{Z}]*$') THEN x.error_message END AS error_message
FROM runs r LEFT JOIN ends x ON x.run_id = r.run_id AND x.rn = 1
