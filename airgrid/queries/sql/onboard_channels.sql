SELECT request_id, coalesce(outcome, if({blank:channel_name}, 'INVALID', 'EXISTS')) AS outcome,
       done.* EXCLUDE (request_id, outcome)
FROM channel_requests
LEFT JOIN (
    SELECT request_id, 'DONE' AS outcome, channel_id, service_id, channel_name AS service_name, service_type,
           ott_enabled, web_enabled, 'N' AS home_made, 'N' AS sat_enabled, 'N' AS sending_updated,
           '3RD' AS feed_source, '' AS logo_url, '' AS ott_group
    FROM {accepted}) done USING (request_id)
