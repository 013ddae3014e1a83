SELECT seq, ts_ms, url, session_id, status FROM $record_requests WHERE status >= 400
