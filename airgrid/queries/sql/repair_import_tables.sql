WITH damaged AS MATERIALIZED (
    SELECT DISTINCT broadcast_id FROM {problems} WHERE problem <> 'channel_unknown'
), sources AS (
    FROM {originals:{versions}} SEMI JOIN damaged USING (broadcast_id)
), judged AS (
    SELECT broadcast_id, t, b, x, t.broadcast_id IS NOT NULL AS repaired,
           repaired AND (x.broadcast_id IS NOT NULL OR t.guide_day >= {today} - 3) AS exported
    FROM damaged LEFT JOIN {batch:FROM sources} t USING (broadcast_id)
    LEFT JOIN broadcasts b USING (broadcast_id) LEFT JOIN epg_export x USING (broadcast_id)
)
SELECT broadcast_id, repaired, t.file_id, if(repaired, t.new_channel, b.channel_id) AS channel_id,
       if(repaired, t.new_program, b.program_id) AS program_id, coalesce(b.user_created, t.from_source) AS user_created,
       if(repaired, t.starts, {moment:b.start}) AS start_local,
       if(repaired, t.code_key, {key:programs.program_code}) AS code_key,
       if(exported, {epoch:t.starts}, x.unix_start_time) AS unix_start_time,
       if(exported, t.change_type_ex, x.change_type_ex) AS change_type_ex,
       if(exported, {now}, x.date_inserted) AS date_inserted
FROM judged LEFT JOIN programs ON programs.program_id = b.program_id
