WITH pairs AS (
    SELECT service_id, {key:service_name} AS name_key, unnest((SELECT list(DISTINCT partner) FROM ott_trace)) AS partner
    FROM channel_service
)
SELECT service_id, partner, coalesce(file_count, 0) AS file_count, coalesce(trace_id, 0) AS last_trace_id,
       ack AS last_ack, created AS last_created
FROM pairs LEFT JOIN {last_files} USING (partner, name_key)
