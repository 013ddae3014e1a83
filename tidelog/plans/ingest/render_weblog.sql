SELECT seq,
       ip_addr || ' ' || strftime(epoch_ms(ts_ms), '%Y-%m-%dT%H:%M:%S.%gZ') || ' ' || method || ' '
           || url || ' ' || response_code || ' ' || response_time || ' ' || session_id AS line
FROM $record_requests
WHERE regexp_full_match(line, '[^ \r\n]+( [^ \r\n]+){6}')
