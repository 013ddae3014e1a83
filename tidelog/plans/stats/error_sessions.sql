SELECT ts_ms, error_per_second AS error_sessions
FROM $stats
WHERE ts_ms >= (SELECT min(tick) FROM $line_requests WHERE status >= 400)
