WITH taken AS {batch:{ready}}
SELECT * FROM {refreshed_export:taken}
