SELECT * FROM {web_programs}
