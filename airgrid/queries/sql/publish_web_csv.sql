SELECT site_id, epg_id, name, description, short_description, cast_list, image_url, p.updated_on,
       count(broadcast_id) AS schedule_rows, min(showing_time) AS first_showing
FROM {web_programs} p LEFT JOIN {web_schedule} USING (site_id, epg_id)
GROUP BY ALL
