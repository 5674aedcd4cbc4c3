-- A match key with a capital standing in for each non-ASCII letter, because levenshtein() counts bytes.
array_to_string([if(unicode(c) < 128, c, chr(65 + unicode(c) % 26)) FOR c IN string_split(@, '')], '')
