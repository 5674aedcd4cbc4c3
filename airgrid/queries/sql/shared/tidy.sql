-- A text without outer white space and with one space for each inner run.
trim(regexp_replace(@, '[ \t\r\n]+', ' ', 'g'), ' ')
