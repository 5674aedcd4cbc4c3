SELECT * FROM {suggestions}
