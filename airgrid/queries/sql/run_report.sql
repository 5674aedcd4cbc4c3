WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY job ORDER BY created DESC NULLS LAST, log_id DESC) AS age FROM job_log
), marked AS (
    SELECT *, age = min(age) OVER (PARTITION BY job, kind) AS last_of_kind,
           age = min(age) OVER (PARTITION BY job, run_id, kind) AS last_of_run
    FROM lines
)
SELECT job, count(*) FILTER (age = 1 AND kind IN ('start', 'alive')) > 0 AS is_running,
       count(DISTINCT run_id) FILTER (kind = 'start') AS started,
       count(DISTINCT run_id) FILTER (kind = 'finish') AS finished,
       count(DISTINCT run_id) FILTER (kind = 'error') AS failed,
       count(DISTINCT run_id) FILTER (kind = 'skipped') AS skipped,
       coalesce(sum(row_count) FILTER (kind = 'finish' AND last_of_run
                                       AND run_id IS NOT NULL AND row_count > 0), 0)::BIGINT AS rows_done,
       max(message) FILTER (kind = 'error' AND last_of_kind) AS last_error,
       max(created) FILTER (kind = 'error' AND last_of_kind) AS last_error_at
FROM marked
GROUP BY job
