-- The local time of an epoch.
{utc:@} + INTERVAL 7 HOUR
