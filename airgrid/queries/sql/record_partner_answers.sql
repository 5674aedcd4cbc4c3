WITH usable AS (SELECT DISTINCT * FROM partner_answers WHERE ack IN ('P', 'F', 'I') AND ack_time IS NOT NULL),
latest AS (
    FROM (FROM usable UNION ALL SELECT trace_id, ack, ack_time FROM ott_trace)
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY ack_time DESC NULLS LAST,
                               CASE ack WHEN 'P' THEN 1 WHEN 'F' THEN 2 WHEN 'I' THEN 3 ELSE 4 END) = 1
)
SELECT t.* REPLACE (l.ack AS ack, l.ack_time AS ack_time), t.ack AS previous_ack,
       l.ack IS DISTINCT FROM t.ack OR l.ack_time IS DISTINCT FROM t.ack_time AS changed,
       (SELECT count(*) FROM usable u WHERE u.trace_id = t.trace_id) AS answer_count
FROM ott_trace t JOIN latest l USING (trace_id)
