-- needs: run_log
WITH b AS (SELECT job, CAST(timezone('UTC', started_at) AS DATE) AS dia, status, error_message FROM run_log WHERE started_at IS NOT NULL),
c AS (SELECT job, dia, CAST(count(*) AS BIGINT) AS runs, CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed FROM b GROUP BY ALL),
l AS (
  SELECT job, dia, regexp_replace(regexp_extract(error_message, '^([^\r\n]*)', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS line, count(*) AS n
  FROM b WHERE status = 'FAILED' AND error_message IS NOT NULL GROUP BY ALL
), t AS (SELECT job, dia, line FROM (SELECT *, row_number() OVER (PARTITION BY job, dia ORDER BY n DESC, line ASC) AS rn FROM l) WHERE rn = 1)
SELECT c.job, c.dia, c.runs, c.failed, c.failed / c.runs AS failure_rate, t.line AS top_error
FROM c LEFT JOIN t ON t.job = c.job AND t.dia = c.dia
