SELECT trace_id, partner, name_key, created, deadline
FROM (SELECT *, date_trunc('hour', created) + INTERVAL 4 HOUR AS deadline FROM {sent}) f
WHERE ack = 'I' AND deadline <= {now}
  AND NOT EXISTS (FROM {sent} g WHERE g.partner = f.partner AND g.name_key = f.name_key
                                  AND g.trace_id > f.trace_id AND g.created < f.deadline)
