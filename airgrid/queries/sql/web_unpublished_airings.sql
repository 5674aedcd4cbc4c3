SELECT * FROM (
    SELECT site_id, broadcast_id, channel_id,
           CASE WHEN (channel_id IN {web_channels}) IS NOT TRUE THEN 'no_web_service'
                WHEN (program_id IN (SELECT program_id FROM programs)) IS NOT TRUE THEN 'no_program'
                WHEN NOT EXISTS (FROM web_channel_mapping m WHERE m.site_id = a.site_id AND m.channel_id = a.channel_id)
                    THEN 'not_mapped'
                WHEN NOT EXISTS (FROM {pages} g WHERE g.site_id = a.site_id AND g.channel_id = a.channel_id)
                    THEN 'no_page' END AS reason
    FROM {each_site:{week}} a
    WHERE change_type_ex = 'C')
WHERE reason IS NOT NULL
