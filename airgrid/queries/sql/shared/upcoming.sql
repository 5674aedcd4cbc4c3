-- The live airings that have not begun.
FROM {airings} WHERE change_type_ex = 'C' AND {local:s} >= {now}
