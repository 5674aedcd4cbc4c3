WITH stated AS MATERIALIZED {versions}, flagged AS (
    SELECT *, EXISTS (FROM stated o WHERE o.file_id = stated.file_id AND o.from_source = '3RD'
                                      AND o.stamp::DATE IN ({today} - 1, {today})) AS is_recalled
    FROM stated
), losing AS (
    SELECT broadcast_id, sum(copies)::BIGINT AS rows_removed FROM flagged WHERE is_recalled GROUP BY broadcast_id
), affected AS (
    SELECT broadcast_id FROM flagged WHERE status = '1'
    QUALIFY row_number() OVER (PARTITION BY broadcast_id ORDER BY stamp DESC NULLS LAST, file_id DESC NULLS LAST) = 1
        AND is_recalled
), remaining AS (
    FROM flagged SEMI JOIN affected USING (broadcast_id) WHERE NOT is_recalled
), sources AS {originals:remaining}, judged AS (
    SELECT broadcast_id, rows_removed, t, b, x, t.broadcast_id IS NOT NULL AS restored,
           NOT restored AND affected.broadcast_id IS NOT NULL AS withdrawn,
           restored AND (x.broadcast_id IS NOT NULL OR t.guide_day >= {today} - 3) AS exported,
           withdrawn AND x.broadcast_id IS NOT NULL AS hidden
    FROM losing LEFT JOIN affected USING (broadcast_id) LEFT JOIN {batch:FROM sources} t USING (broadcast_id)
    LEFT JOIN broadcasts b USING (broadcast_id) LEFT JOIN epg_export x USING (broadcast_id)
)
SELECT broadcast_id, rows_removed,
       CASE WHEN restored THEN 'restored' WHEN withdrawn THEN 'withdrawn' ELSE 'unaffected' END AS outcome, t.file_id,
       if(restored, t.new_channel, b.channel_id) AS channel_id,
       CASE WHEN restored THEN t.new_change WHEN withdrawn AND b.broadcast_id IS NOT NULL THEN 'D'
            ELSE b.change_type END AS change_type,
       if(restored, t.starts, {moment:b.start}) AS start_local, if(exported, t.title_en, x.title_en) AS title_en,
       if(exported, {epoch:t.starts}, x.unix_start_time) AS unix_start_time,
       CASE WHEN exported THEN t.change_type_ex WHEN hidden THEN 'D' ELSE x.change_type_ex END AS change_type_ex,
       if(exported OR hidden, {now}, x.date_inserted) AS date_inserted
FROM judged
