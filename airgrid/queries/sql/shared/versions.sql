-- Every version of the feed, with its texts read and its feed decided.
SELECT *,
       row_number() OVER (PARTITION BY broadcast_id ORDER BY stamp DESC NULLS LAST, file_id DESC NULLS LAST) = 1
           AS is_current,
       CASE WHEN NOT is_valid THEN NULL
            WHEN from_source = 'HDVN' AND duration >= 180 THEN 'inhouse'
            WHEN is_national THEN 'national'
            WHEN from_source <> 'HDVN' AND channel_name IS NOT NULL THEN 'third_party' END AS feed
FROM (
    SELECT v.*, coalesce(date_updated, date_created) AS stamp,
           {date:broadcast_date} AS guide_day, {date:start_date} AS start_day,
           {moment:start} AS starts, {moment:end} AS ends, date_diff('second', starts, ends) AS duration,
           regexp_full_match({key:channel_name}, 'vtv[1-9]') AS is_national,
           NOT EXISTS (FROM {faults} f
                       WHERE f.broadcast_id = v.broadcast_id AND f.file_id IS NOT DISTINCT FROM v.file_id) AS is_valid
    FROM (SELECT *, count(*) AS copies FROM epg_record GROUP BY ALL) v)
