WITH taken AS MATERIALIZED {batch:{ready}}, staged AS (
    SELECT broadcast_id, count(*) AS staging_rows, count(*) FILTER (new_status = '0') AS waiting_rows
    FROM (SELECT *, if(broadcast_id IN (SELECT broadcast_id FROM taken), '1', status) AS new_status FROM epg_record)
    WHERE (new_status = '1' AND {date:broadcast_date} < {today} - 30) IS NOT TRUE
    GROUP BY broadcast_id
), stored AS (
    SELECT broadcast_id, 1 AS n, {date:broadcast_date} AS guide_day, program_id
    FROM broadcasts ANTI JOIN taken USING (broadcast_id)
    UNION ALL
    SELECT broadcast_id, 1, guide_day, new_program FROM taken
), exported AS (
    SELECT broadcast_id, 1 AS n, {date:broadcast_date} AS guide_day, change_type_ex FROM {refreshed_export:taken}
    WHERE (guide_day < {today} - 3) IS NOT TRUE
), retitled AS (
    SELECT code_key, known_id, new_program, title_en FROM taken
    QUALIFY row_number() OVER (PARTITION BY code_key ORDER BY stamp DESC NULLS LAST, broadcast_id DESC) = 1
), titles AS (
    SELECT program_id, coalesce(retitled.title_en, programs.title_en) AS program_title
    FROM programs LEFT JOIN retitled ON code_key = {key:program_code}
    UNION ALL
    SELECT new_program, title_en FROM retitled WHERE known_id IS NULL
)
SELECT broadcast_id, coalesce(staging_rows, 0) AS staging_rows, coalesce(waiting_rows, 0) AS waiting_rows,
       coalesce(stored.n, 0)::BIGINT AS broadcast_rows, coalesce(exported.n, 0)::BIGINT AS export_rows,
       stored.guide_day AS broadcast_day, exported.guide_day AS export_day, change_type_ex, program_title
FROM staged FULL JOIN stored USING (broadcast_id) FULL JOIN exported USING (broadcast_id)
LEFT JOIN titles USING (program_id)
