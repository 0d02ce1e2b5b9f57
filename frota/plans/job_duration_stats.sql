-- needs: run_log
WITH d AS (
  SELECT job, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS d FROM run_log
  WHERE status = 'SUCCESS' AND started_at IS NOT NULL AND ended_at IS NOT NULL
), r AS (SELECT job, d, row_number() OVER (PARTITION BY job ORDER BY d) AS pos, count(*) OVER (PARTITION BY job) AS n FROM d)
SELECT job, CAST(max(n) AS BIGINT) AS runs, avg(d) AS mean_s,
  max(d) FILTER (WHERE pos = greatest(ceil(0.5 * n), 1)) AS p50_s,
  max(d) FILTER (WHERE pos = greatest(ceil(0.95 * n), 1)) AS p95_s, max(d) AS max_s
FROM r GROUP BY job
