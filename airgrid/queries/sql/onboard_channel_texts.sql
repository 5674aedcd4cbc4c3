SELECT channel_id, item.*, false AS is_new FROM (SELECT channel_id, unnest(texts) AS item FROM channels)
WHERE item IS NOT NULL
UNION ALL SELECT channel_id, 'vi', channel_name, short_summary_vi, '', true FROM {accepted}
UNION ALL SELECT channel_id, 'en', channel_name, short_summary_en, '', true FROM {accepted}
