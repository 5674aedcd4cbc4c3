-- The satellite channels and their names.
SELECT channel_id, arg_min(service_name, service_id) AS xml_name FROM channel_service
WHERE service_name IS NOT NULL
  AND channel_id IN (SELECT channel_id FROM channel_service
                     WHERE sat_enabled = 'Y' AND service_name IS NOT NULL AND feed_source IS NOT NULL)
GROUP BY ALL
