-- The epoch of a local time, cut to the second.
floor(epoch(@))::BIGINT - 7 * 3600
