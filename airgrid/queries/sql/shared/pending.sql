-- The current feed rows that wait for an import.
SELECT *, CASE WHEN NOT is_valid THEN 'invalid'
               WHEN feed IS NULL THEN 'stranded'
               WHEN start_day < {today} THEN 'late'
               WHEN start_day > {today} + 8 THEN 'early'
               ELSE 'ready' END AS state
FROM {versions}
WHERE is_current AND status = '0'
