SELECT job, if(strpos(message, ': ') > 0, left(message, strpos(message, ': ') - 1), 'unknown') AS step, log_code,
       count(*) AS line_count, count(DISTINCT run_id) AS run_count,
       min(created) AS first_seen, max(created) AS last_seen,
       (rank() OVER (PARTITION BY job ORDER BY count(DISTINCT run_id) DESC))::INT AS place
FROM job_log
WHERE kind = 'error'
GROUP BY job, step, log_code
