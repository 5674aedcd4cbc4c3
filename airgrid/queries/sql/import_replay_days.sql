WITH feed_versions AS {versions},
run_days AS (
    SELECT unnest(generate_series(coalesce(min(stamp)::DATE, {today}), {today}, INTERVAL 1 DAY))::DATE AS run_day
    FROM feed_versions
), considered AS (
    SELECT run_day, broadcast_id, file_id, feed, start_day
    FROM run_days JOIN feed_versions ON stamp IS NULL OR stamp::DATE <= run_day
    QUALIFY row_number() OVER (PARTITION BY run_day, broadcast_id
                               ORDER BY stamp DESC NULLS LAST, file_id DESC NULLS LAST) = 1
), imports AS (
    SELECT broadcast_id, file_id, min(run_day) AS last_import,
           count(*) OVER (PARTITION BY broadcast_id) AS import_count,
           min(min(run_day)) OVER (PARTITION BY broadcast_id) AS first_import
    FROM considered
    WHERE feed IS NOT NULL AND start_day BETWEEN run_day AND run_day + 8
    GROUP BY broadcast_id, file_id
    QUALIFY last_import = max(last_import) OVER (PARTITION BY broadcast_id)
), chosen AS (
    SELECT v.*, import_count, first_import, last_import
    FROM imports i JOIN feed_versions v ON v.broadcast_id = i.broadcast_id AND v.file_id IS NOT DISTINCT FROM i.file_id
)
SELECT broadcast_id, import_count, first_import, last_import, file_id, new_channel AS channel_id,
       new_genre AS genre_id, {epoch:starts} AS unix_start_time, change_type_ex
FROM {batch:FROM chosen}
