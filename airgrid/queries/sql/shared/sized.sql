-- One part of a row's key, written so that no two keys read the same.
coalesce(length(@::VARCHAR) || ':' || @, '')
