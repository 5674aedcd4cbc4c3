WITH changes AS (
    SELECT *, coalesce(change_type = 'D' AND lag(change_type) OVER w IS DISTINCT FROM 'D', false) AS withdrawn,
           unix_start_time - {epoch:valid_from} AS to_new, lag(unix_start_time) OVER w - {epoch:valid_from} AS to_old
    FROM {history} WINDOW w AS (PARTITION BY broadcast_id ORDER BY version_no)
)
SELECT broadcast_id, count(*) AS change_count, min(notice) AS least_notice, max(retimed) AS retimed,
       max(retitled) AS retitled, max(withdrawn) AS withdrawn
FROM (SELECT *, least(if(abs(to_new) < 48 * 3600, to_new, NULL), if(abs(to_old) < 48 * 3600, to_old, NULL)) AS notice
      FROM changes)
WHERE version_no > 1 AND notice IS NOT NULL AND (retimed OR retitled OR withdrawn)
GROUP BY ALL
