-- The match key of a text.
rtrim(lower({fold:@}), ' ')
