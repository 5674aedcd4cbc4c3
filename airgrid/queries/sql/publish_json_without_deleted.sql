WITH services AS (FROM {ott_services} WHERE ott_group = 'G1' AND service_type = 'SD'),
chosen AS (
    SELECT service_id AS file_key, w.* FROM services JOIN {week} w USING (channel_id)
    WHERE guide_day <= {today} AND change_type_ex IS DISTINCT FROM 'D'
)
SELECT service_id, service_name, {today} - 1 AS from_date, 1 AS day_count, 'Y' AS purge_flag,
       count(position) AS event_count, count(*) FILTER (is_filler) AS filler_count,
       count(*) FILTER (j.ott_enabled = 'N') AS blocked_count,
       min(unix_start_time) AS first_start, max(unix_end_time) AS last_end
FROM services LEFT JOIN {json_events:chosen} j ON file_key = service_id
WHERE withheld IS NOT TRUE
GROUP BY service_id, service_name
