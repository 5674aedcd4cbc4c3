-- Whether a text is null or only white space.
coalesce({tidy:@}, '') = ''
