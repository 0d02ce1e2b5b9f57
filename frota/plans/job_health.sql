-- needs: run_log
-- job health as of the newest event, from each job's last run (max age 26 hours)
WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job ORDER BY started_at DESC NULLS LAST, run_id DESC) AS rn FROM run_log
  ) WHERE rn = 1
)
SELECT job, run_id, status, started_at, ended_at,
  CASE WHEN status = 'FAILED' THEN 'FAIL'
       WHEN status = 'RUNNING' OR started_at IS NULL
         OR started_at < (SELECT max(ts) FROM run_events) - INTERVAL 26 HOUR THEN 'WARN'
       ELSE 'OK' END AS health
FROM last
