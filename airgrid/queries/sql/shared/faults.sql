-- One row per stored feed row and faulty column.
SELECT * FROM (
    SELECT id AS broadcast_id, file AS file_id, column_name,
           CASE WHEN value IS NULL THEN CASE WHEN required THEN 'missing' END
                WHEN length(value) > width THEN 'too_long'
                WHEN column_name LIKE '%date' AND {date:value} IS NULL THEN 'unreadable'
                WHEN column_name LIKE '%time' AND {time:value} IS NULL THEN 'unreadable' END AS reason,
           length(value)::INT AS value_length
    FROM (SELECT broadcast_id AS id, file_id AS file, * EXCLUDE (channel_id, date_created, date_updated)
          FROM epg_record)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id, file))))
    JOIN (VALUES
        ('broadcast_id', 100, true), ('channel_name', 100, false), ('broadcast_date', 10, true),
        ('start_date', 10, true), ('start_time', 8, true), ('end_date', 10, false), ('end_time', 8, false),
        ('program_id', 255, false), ('is_rebroadcast', 1, false), ('title_en', 124, true), ('title_vi', 124, true),
        ('subtitle_en', 124, false), ('subtitle_vi', 124, false), ('summary_en', 2000, false),
        ('summary_vi', 2000, false), ('short_summary_en', 1000, false), ('short_summary_vi', 1000, false),
        ('director', 500, false), ('cast_list', 500, false), ('genre_id', 10, true), ('ott_enabled', 1, false),
        ('parental_rating', 5, false), ('image_url', 1000, false), ('status', 1, false), ('file_id', 200, false),
        ('from_source', 20, true), ('change_type', 1, false)) limits(column_name, width, required) USING (column_name))
WHERE reason IS NOT NULL
