-- Export rows with their guide day read.
SELECT *, {date:broadcast_date} AS guide_day, unix_start_time AS s, unix_end_time AS e FROM epg_export
