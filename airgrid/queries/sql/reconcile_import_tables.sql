SELECT * FROM {problems}
