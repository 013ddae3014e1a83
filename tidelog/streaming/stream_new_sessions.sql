WITH seen AS (
    SELECT DISTINCT session_id, floor(arrived_ms / 60000)::BIGINT * 60000 AS minute_ms
    FROM $record_requests
    WHERE session_id IS NOT NULL
)
SELECT minute_ms, count(*) FILTER (is_new) AS new_sessions,
       count(*) FILTER (NOT is_new) AS returning_sessions
FROM (SELECT *, minute_ms = min(minute_ms) OVER (PARTITION BY session_id)
                AND session_id NOT IN (SELECT session_id FROM saved_sessions) AS is_new
      FROM seen)
GROUP BY minute_ms
