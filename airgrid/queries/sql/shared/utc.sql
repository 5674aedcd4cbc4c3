-- The UTC time of an epoch.
make_timestamp((@) * 1000000)
