WITH taken AS (
    SELECT *, row_number() OVER (PARTITION BY code_key ORDER BY stamp NULLS FIRST, broadcast_id) AS nth,
           count(*) OVER (PARTITION BY code_key) AS airings
    FROM {batch:{ready}}
), identities AS (
    SELECT program_id AS stored_id, program_code, program_id, user_created, date_created FROM programs
    UNION ALL
    SELECT NULL, code, new_program, from_source, date_created FROM taken WHERE nth = 1 AND known_id IS NULL
)
SELECT program_id AS stored_id, program_code, * EXCLUDE (program_code)
FROM programs ANTI JOIN taken ON code_key = {key:program_code}
UNION ALL
SELECT stored_id, program_code, i.program_id, new_genre, title_en, title_vi, subtitle_en, subtitle_vi,
       short_summary_en, short_summary_vi, summary_en, summary_vi, image_url, director, cast_list, parental_rating,
       ott_enabled, user_created, i.date_created, {now}, duration
FROM identities i JOIN (FROM taken WHERE nth = airings) ON code_key = {key:program_code}
