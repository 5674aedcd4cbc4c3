WITH services AS (
    SELECT service_id, channel_id, {key:service_name} AS name_key FROM channel_service
    WHERE ott_enabled = 'Y' AND name_key NOT LIKE '%usp%'
), files AS (
    SELECT *, {date:from_date} AS first_day FROM {sent} WHERE partner = 'partner_a' AND ack = 'P'
)
SELECT service_id, broadcast_id, trace_id, {epoch:created} - {epoch:date_inserted} AS lag_seconds,
       coalesce(created < {local:s}, false) AS in_time
FROM {airings}
JOIN services v USING (channel_id)
LEFT JOIN files f
    ON f.name_key = v.name_key AND created >= date_inserted AND guide_day - first_day BETWEEN 0 AND day_count
WHERE change_type_ex = 'C'
QUALIFY row_number() OVER (PARTITION BY service_id, broadcast_id ORDER BY created, trace_id) = 1
