-- The export rows that a seven-day export covers.
FROM {airings} WHERE guide_day BETWEEN {today} - 1 AND {today} + 6
