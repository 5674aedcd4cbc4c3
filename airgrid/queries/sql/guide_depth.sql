WITH filled AS (
    SELECT channel_id, list(DISTINCT guide_day) AS days FROM {airings}
    WHERE change_type_ex = 'C' AND guide_day IS NOT NULL
    GROUP BY ALL
), unfilled AS (
    SELECT channel_id, days,
           [n::INT FOR n IN range(coalesce(len(days), 0) + 9)
            IF list_contains(days, {today} + n::INT) IS NOT TRUE] AS ahead
    FROM (SELECT DISTINCT channel_id FROM channel_service) LEFT JOIN filled USING (channel_id)
)
SELECT channel_id, {today} + ahead[1] AS first_empty_day, ahead[1] AS days_ahead,
       len([n FOR n IN ahead IF n <= 8])::INT AS missing_days, list_max(days) AS last_filled_day
FROM unfilled
