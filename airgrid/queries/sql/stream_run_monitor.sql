WITH lines AS (
    FROM job_log WHERE run_id IS NOT NULL AND created IS NOT NULL AND kind IN ('start', 'finish', 'error', 'skipped')
), starts AS (
    SELECT job, run_id, min(created) AS started FROM lines WHERE kind = 'start' GROUP BY ALL
), closings AS (
    SELECT DISTINCT ON (job, run_id) * FROM lines WHERE kind <> 'start' ORDER BY created, log_id
)
SELECT job, run_id, started, created AS ended,
       coalesce(kind, if(started < {now} - INTERVAL 1 HOUR, 'stuck', 'running')) AS outcome, row_count,
       {epoch:created} - {epoch:started} AS run_seconds
FROM starts FULL JOIN closings USING (job, run_id)
