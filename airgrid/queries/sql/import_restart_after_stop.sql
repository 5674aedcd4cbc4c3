SELECT broadcast_id, 1::BIGINT AS broadcast_rows, 1::BIGINT AS export_rows, '1' AS status, true AS linked,
       (known_id IS NULL)::BIGINT AS programs_added, new_channel AS channel_id, change_type_ex,
       coalesce(b.user_created, from_source) AS user_created
FROM {batch:{ready}} LEFT JOIN broadcasts b USING (broadcast_id)
