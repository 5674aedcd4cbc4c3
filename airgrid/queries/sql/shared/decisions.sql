-- Whether the main partner is due a file for each service.
SELECT *, changed AND (last_created IS NULL OR coalesce(last_ack = 'P', false) OR stale) AS send,
       CASE WHEN stale THEN 1 ELSE 7 END AS day_count
FROM (
    SELECT v.service_id, v.channel_id, v.service_name, f.ack AS last_ack, f.created AS last_created,
           EXISTS (FROM {week} w
                   WHERE w.channel_id = v.channel_id AND (f.created IS NULL OR w.date_inserted > f.created)) AS changed,
           coalesce(f.ack = 'I' AND {now} > date_trunc('hour', f.created) + INTERVAL 3 HOUR, false) AS stale
    FROM {ott_services} v LEFT JOIN {last_files} f ON f.name_key = v.name_key AND f.partner = 'partner_a')
