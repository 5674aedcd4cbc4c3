-- The time of day that a feed text names.
CASE WHEN regexp_full_match(@, '\d\d?:\d\d?:\d\d?') THEN try_strptime(@, '%H:%M:%S')::TIME END
