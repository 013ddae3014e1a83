SELECT seq, 'ok' AS outcome, ts_ms, url, session_id FROM $line_requests
UNION ALL
SELECT seq, reason, NULL, NULL, NULL FROM $quarantine_lines
