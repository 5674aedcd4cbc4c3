WITH chosen AS (FROM {pending} WHERE is_valid AND start_day BETWEEN {today} AND {today} + 8 AND is_national)
SELECT * FROM {imported:FROM chosen}
