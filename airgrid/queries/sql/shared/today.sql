-- The day of the snapshot.
{now}::DATE
