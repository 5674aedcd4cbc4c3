-- The web sites that are switched on.
SELECT DISTINCT site_id FROM web_channel_mapping WHERE web_enabled = 'Y' AND site_id IS NOT NULL
