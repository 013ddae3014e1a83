SELECT session_id,
       coalesce(seen_ms, epoch_ms(date_trunc('millisecond', last_seen))) AS last_seen_ms,
       coalesce(error_ms, epoch_ms(date_trunc('millisecond', last_error))) AS last_error_ms,
       CASE WHEN last_seen IS NULL THEN 'inserted' WHEN seen_ms IS NULL THEN 'kept'
            ELSE 'updated' END AS outcome
FROM saved_sessions
FULL JOIN (
    SELECT session_id, last(ts_ms ORDER BY arrived_ms, seq) AS seen_ms,
           last(ts_ms ORDER BY arrived_ms, seq) FILTER (status >= 400) AS error_ms
    FROM $session_requests
    WHERE arrived_ms - ts_ms <= 30000
    GROUP BY session_id
) USING (session_id)
