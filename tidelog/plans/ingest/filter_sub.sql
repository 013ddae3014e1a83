SELECT seq, ip_addr, ts_ms, method, url, response_code, response_time, session_id
FROM $record_requests
WHERE starts_with(url, '/sub')
