SELECT session_id, last(ts_ms ORDER BY arrived_ms, seq) AS last_seen_ms,
       last(url ORDER BY arrived_ms, seq) AS last_url, count(*) AS requests
FROM $line_requests
WHERE arrived_ms - ts_ms <= 30000
GROUP BY session_id
