-- The files that the main partner is due and gets. Trace ids follow the order of the services.
SELECT service_id, service_name, day_count, count(position) AS event_count,
       (SELECT coalesce(max(trace_id), 0) FROM ott_trace) + row_number() OVER (ORDER BY service_id) AS trace_id
FROM {decisions} LEFT JOIN {due_events} ON file_key = service_id
WHERE send AND withheld IS NOT TRUE
GROUP BY service_id, service_name, day_count
