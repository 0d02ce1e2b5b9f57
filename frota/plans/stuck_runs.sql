-- needs: run_log
-- runs still RUNNING more than six hours before the newest event
WITH p AS (SELECT max(ts) AS as_of FROM run_events)
SELECT run_id, job, started_at, (epoch_us(p.as_of) - epoch_us(started_at)) / 3.6e9 AS age_hours
FROM run_log, p
WHERE status = 'RUNNING' AND started_at < p.as_of - INTERVAL 6 HOUR
