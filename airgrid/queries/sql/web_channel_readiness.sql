WITH sizes AS (
    SELECT channel_id, count(*) AS export_rows FROM epg_export WHERE channel_id IN {web_channels} GROUP BY ALL
)
SELECT site_id, channel_id, export_rows, count(is_mapping) > 0 AS mapped,
       count(DISTINCT page_id) AS page_count, max(page_id) AS max_page_id
FROM {each_site:sizes}
LEFT JOIN (SELECT site_id, channel_id, true AS is_mapping FROM web_channel_mapping) USING (site_id, channel_id)
LEFT JOIN {pages} USING (site_id, channel_id)
GROUP BY ALL
