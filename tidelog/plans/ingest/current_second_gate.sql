SELECT seq, arrived_ms, ip_addr, ts_ms, method, url, response_code, response_time, session_id
FROM $record_requests
WHERE ts_ms BETWEEN tick - 1000 AND tick
