-- The true number of sessions with a request in the 30 seconds before each second.
WITH requests AS $session_requests
SELECT ts_ms, active_session FROM $request_time_counts
