-- The services that streaming partners get.
SELECT *, {key:service_name} AS name_key FROM channel_service
WHERE ott_enabled = 'Y' AND name_key NOT LIKE '%usp%'
  AND feed_source IS NOT NULL AND service_type IS NOT NULL AND ott_group IS NOT NULL
