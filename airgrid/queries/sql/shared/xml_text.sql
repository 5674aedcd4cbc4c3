-- A tidied text without the characters that XML forbids, or null if nothing is left.
{text:regexp_replace(@, '[\x00-\x08\x0B\x0C\x0E-\x1F' || chr(65534) || chr(65535) || ']', '', 'g')}
