SELECT broadcast_id, file_id, feed, start_day AS start_date,
       CASE WHEN start_day <= {today} + 10 THEN greatest({today}, start_day - 8) END AS released_on,
       (released_on IS NOT NULL)::BIGINT AS release_count
FROM {pending}
WHERE state IN ('ready', 'early')
