-- Every version of every airing, and what it changed.
SELECT broadcast_id, (row_number() OVER w)::INT AS version_no, file_id, stamp AS valid_from,
       lead(stamp) OVER w AS valid_to, is_current, title_en, change_type, {epoch:starts} AS unix_start_time,
       row_number() OVER w > 1
           AND (starts IS DISTINCT FROM lag(starts) OVER w OR ends IS DISTINCT FROM lag(ends) OVER w) AS retimed,
       row_number() OVER w > 1 AND {key:title_en} IS DISTINCT FROM lag({key:title_en}) OVER w AS retitled
FROM {versions}
WINDOW w AS (PARTITION BY broadcast_id ORDER BY stamp NULLS FIRST, file_id NULLS FIRST)
