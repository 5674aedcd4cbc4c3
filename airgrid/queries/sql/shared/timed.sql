-- The airings that take up time on a channel.
FROM {airings} WHERE {is_timed}
