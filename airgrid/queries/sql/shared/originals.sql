-- Of some versions, each airing's last valid one that has been imported.
FROM @ WHERE status = '1' AND is_valid
QUALIFY row_number() OVER (PARTITION BY broadcast_id ORDER BY stamp DESC NULLS LAST, file_id DESC NULLS LAST) = 1
