-- Whether an airing takes up time on a channel.
change_type_ex = 'C' AND channel_id <> 0 AND e > s
