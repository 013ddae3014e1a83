SELECT session_id, ts_ms AS last_seen_ms, arrived_ms
FROM $session_requests
WHERE arrived_ms - ts_ms <= 30000
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY arrived_ms DESC, seq DESC) = 1
