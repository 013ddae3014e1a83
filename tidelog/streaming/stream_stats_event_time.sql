WITH requests AS (SELECT * FROM $session_requests WHERE arrived_ms - ts_ms <= 30000)
SELECT * FROM $request_time_counts
