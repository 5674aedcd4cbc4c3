SELECT table_name, row_day, count(*) AS rows_before, count(*) FILTER (expired) AS rows_deleted,
       rows_before - rows_deleted AS rows_kept
FROM (
    SELECT 'epg_record' AS table_name, {date:broadcast_date} AS row_day,
           status = '1' AND row_day < {today} - 30 AS expired
    FROM epg_record
    UNION ALL SELECT 'epg_export', guide_day, guide_day < {today} - 3 FROM {airings}
    UNION ALL SELECT 'job_log', created::DATE, created <= ({today} - 30)::TIMESTAMP FROM job_log
    UNION ALL SELECT 'broadcast_history', {date:start_date}, {date:start_date} < {today} - 1 FROM broadcasts)
GROUP BY table_name, row_day
