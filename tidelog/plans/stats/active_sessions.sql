WITH requests AS $session_requests
SELECT ts_ms, active AS active_session FROM $tick_counts
