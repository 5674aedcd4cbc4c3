WITH chosen AS (FROM {ready} QUALIFY row_number() OVER (PARTITION BY feed ORDER BY start_day, broadcast_id) <= 200)
SELECT * FROM {imported:FROM chosen}
