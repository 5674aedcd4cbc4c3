-- The channels that have a service on the web.
SELECT channel_id FROM channel_service WHERE web_enabled = 'Y' AND feed_source IS NOT NULL
