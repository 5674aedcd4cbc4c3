SELECT * EXCLUDE (digest),
       concat_ws('-', digest[1:8], digest[9:12], '3' || digest[14:16], '8' || digest[18:20], digest[21:32]) AS guid
FROM (
    SELECT *, md5(concat_ws('/', 'web_schedule', {sized:site_id}, {sized:page_id}, {sized:service_type},
                            {sized:broadcast_id})) AS digest
    FROM {web_schedule})
