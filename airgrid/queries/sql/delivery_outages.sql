WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY partner, name_key ORDER BY created, trace_id) AS nth FROM {sent}
), stretches AS (
    SELECT partner, name_key, arg_min(trace_id, nth) AS first_trace_id, min(created) AS began,
           count(*) AS file_count, max(nth) + 1 AS nth
    FROM (SELECT *, nth - row_number() OVER (PARTITION BY partner, name_key ORDER BY nth) AS island
          FROM numbered WHERE ack IS DISTINCT FROM 'P')
    GROUP BY partner, name_key, island
    HAVING count(*) >= 2
)
SELECT first_trace_id, partner, name_key, began, file_count, created AS recovered,
       coalesce({epoch:created}, {epoch:{now}}) - {epoch:began} AS outage_seconds
FROM stretches LEFT JOIN numbered USING (partner, name_key, nth)
