WITH chosen AS (
    FROM {pending}
    WHERE is_valid AND start_day BETWEEN {today} AND {today} + 8 AND from_source = 'HDVN' AND duration >= 180
)
SELECT * FROM {imported:FROM chosen}
