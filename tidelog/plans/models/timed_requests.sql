-- Each request whose response time can be learned or predicted, once.
SELECT DISTINCT seq, session_id, duration AS actual_ms
FROM $record_requests
WHERE session_id IS NOT NULL AND url IS NOT NULL AND duration IS NOT NULL
