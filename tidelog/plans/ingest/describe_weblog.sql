SELECT seq,
       'WebLog { ipAddr = ' || coalesce(ip_addr, 'null')
           || ', timestamp = ' || strftime(epoch_ms(ts_ms), '%Y-%m-%dT%H:%M')
           || if(ts_ms % 60000 = 0, '', strftime(epoch_ms(ts_ms), ':%S'))
           || if(ts_ms % 1000 = 0, '', strftime(epoch_ms(ts_ms), '.%g'))
           || 'Z, method = ' || coalesce(method, 'null')
           || ', responseCode = ' || coalesce(response_code, 'null')
           || ', responseTime = ' || coalesce(response_time, 'null')
           || ',sessionId = ' || coalesce(session_id, 'null') AS description
FROM $record_requests
WHERE ts IS NOT NULL
