SELECT word, count(*) AS airing_count, count(DISTINCT program_id) AS program_count,
       first(broadcast_id ORDER BY s, broadcast_id) AS next_id, min(s) AS next_start
FROM (
    SELECT DISTINCT broadcast_id, program_id, s,
           unnest(regexp_extract_all({key:title_en}, '[a-z0-9]+')
                  || regexp_extract_all({key:title_vi}, '[a-z0-9]+')) AS word
    FROM {upcoming})
GROUP BY word
