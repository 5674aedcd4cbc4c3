WITH airings AS MATERIALIZED (
    SELECT program_id, {date:broadcast_date} AS guide_day,
           (guide_day < {today} - 30 AND broadcast_id NOT IN (SELECT broadcast_id FROM epg_export)
            AND broadcast_id NOT IN (SELECT broadcast_id FROM {pending})) IS TRUE AS moves
    FROM broadcasts
), counts AS (
    SELECT program_id, count(*) FILTER (moves) AS archived, count(*) FILTER (NOT moves) AS kept,
           min(guide_day) FILTER (moves) AS first_day, max(guide_day) FILTER (moves) AS last_day
    FROM airings GROUP BY program_id
)
FROM (SELECT program_id,
             (coalesce(kept, 0) = 0 AND coalesce(date_updated, date_created) < {today} - 30
              AND program_id NOT IN (SELECT program_id FROM epg_export WHERE program_id IS NOT NULL)
              AND program_id <> (SELECT max(program_id) FROM programs)) IS TRUE AS retired,
             coalesce(archived, 0) AS archived_count, coalesce(kept, 0) AS kept_count, first_day, last_day, title_en
      FROM counts FULL JOIN programs USING (program_id))
WHERE retired OR archived_count > 0
