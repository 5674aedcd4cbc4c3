-- A tidied text, or null if it is blank.
nullif({tidy:@}, '')
