SELECT feed, (row_number() OVER (PARTITION BY feed ORDER BY start_day, broadcast_id))::INT AS position,
       broadcast_id, start_day AS start_date, count(*) OVER (PARTITION BY feed) AS waiting
FROM {ready}
QUALIFY position <= 200
