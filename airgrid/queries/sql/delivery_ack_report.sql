SELECT partner, created::DATE AS sent_day, count(*) AS file_count, count(DISTINCT name_key) AS service_count,
       count(*) FILTER (ack = 'P') AS processed_count, count(*) FILTER (ack = 'I') AS open_count,
       file_count - processed_count - open_count AS other_count,
       sum(coalesce(event_count, 0))::BIGINT AS event_total,
       median(wait)::DOUBLE AS median_wait, max(wait) AS longest_wait
FROM (SELECT *, CASE WHEN ack = 'P' AND ack_time >= created THEN {epoch:ack_time} - {epoch:created} END AS wait
      FROM {sent})
GROUP BY partner, sent_day
