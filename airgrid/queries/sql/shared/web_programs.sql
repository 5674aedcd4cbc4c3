-- The web programme table.
WITH aired AS (
    SELECT program_id, 70000 + row_number() OVER (ORDER BY program_id NULLS FIRST) AS epg_id
    FROM {airings}
    WHERE change_type_ex = 'C' AND guide_day >= {today} - 1 AND channel_id IN {web_channels}
    GROUP BY program_id
)
SELECT site_id, program_id, epg_id,
       if(site_id = 1, title_vi, title_en) AS name,
       if(site_id = 1, summary_vi, summary_en) AS description,
       if(site_id = 1, short_summary_vi, short_summary_en) AS short_description,
       if(site_id = 1, subtitle_vi, subtitle_en) AS subtitle,
       if(site_id = 1, label_vi, label_en) AS genre_label,
       {fold:trim(title_en, ' ')} AS slug, director, cast_list, parental_rating,
       if(ott_enabled = 'Y', 1, 0) AS is_ott_enabled, {image:image_url} AS image_url,
       date_created AS created_on, coalesce(date_updated, date_created) AS updated_on
FROM {each_site:aired} JOIN programs USING (program_id) LEFT JOIN genres USING (genre_id)
