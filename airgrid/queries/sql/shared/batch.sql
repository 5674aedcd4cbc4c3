-- Feed rows as they are imported. New programme ids follow the order of the codes.
WITH placed AS (
    SELECT *, EXISTS (FROM channels c WHERE c.channel_id = new_channel AND home_made = 'Y') AS inhouse,
           CASE WHEN coalesce(program_id, '0') = '0' THEN {fold:title_en} || '_' || new_genre
                ELSE program_id END AS code
    FROM {repaired:@}
), highest AS (
    SELECT coalesce(max(program_id), 0) AS id
    FROM (SELECT program_id FROM programs UNION SELECT program_id FROM broadcasts
          UNION SELECT program_id FROM epg_export)
)
SELECT placed.*, {key:code} AS code_key, known.id AS known_id,
       NOT inhouse AND start_day <> guide_day AS spills,
       coalesce(CASE WHEN inhouse THEN duration < 180 ELSE duration <= 60 END, false) AS is_short,
       CASE WHEN spills THEN 'D' ELSE change_type END AS new_change,
       CASE WHEN is_short THEN 'D' ELSE new_change END AS change_type_ex,
       coalesce(known.id, (FROM highest) + dense_rank() OVER (PARTITION BY known.id ORDER BY {key:code})) AS new_program
FROM placed
LEFT JOIN (SELECT {key:program_code} AS stored_key, min(program_id) AS id FROM programs GROUP BY 1) known
    ON stored_key = {key:code}
