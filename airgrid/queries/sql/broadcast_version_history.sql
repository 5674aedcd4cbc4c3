SELECT * FROM {history}
