-- The pages of each channel on each site.
SELECT DISTINCT m.site_id, channel_id, page_id, service_type
FROM web_channel_mapping m JOIN web_document d ON d.site_id = m.site_id AND d.epg_id = m.channel_code
