SELECT ts_ms, sub_per_second
FROM $stats
WHERE ts_ms >= (SELECT min(tick) FROM $line_requests WHERE starts_with(url, '/sub'))
