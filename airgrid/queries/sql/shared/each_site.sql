-- Some rows, once for every web site.
SELECT unnest((SELECT list(site_id) FROM {sites})) AS site_id, * FROM @
