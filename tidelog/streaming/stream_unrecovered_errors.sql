WITH answers AS (SELECT * FROM $record_requests WHERE session_id IS NOT NULL)
SELECT DISTINCT seq, session_id, url, arrived_ms
FROM answers AS failure
WHERE status >= 400 AND NOT EXISTS (
    SELECT 1 FROM answers AS success
    WHERE success.status < 400 AND success.session_id = failure.session_id
      AND success.arrived_ms - failure.arrived_ms BETWEEN 1 AND 30000)
