-- The local start or end of a row that holds it as two texts.
{date:@_date} + {time:@_time}
