WITH requests AS $session_requests,
seconds AS (
    SELECT unnest(generate_series(min(tick), max(tick), 1000)) AS second_ms FROM requests
), sightings AS (
    SELECT session_id, unnest(if(status >= 400, ['any', 'error'], ['any'])) AS kind, ts_ms, tick,
           arrived_ms, seq
    FROM requests
    WHERE arrived_ms - ts_ms <= 30000
    UNION ALL
    SELECT session_id, unnest(['any', 'error']),
           epoch_ms(date_trunc('millisecond', unnest([last_seen, last_error]))),
           (SELECT min(tick) FROM requests), NULL, NULL
    FROM saved_sessions
), latest AS (
    SELECT kind, tick,
           least(ts_ms + 30000, (SELECT max(tick) FROM requests), lead(tick) OVER (
               PARTITION BY kind, session_id ORDER BY arrived_ms NULLS FIRST, seq) - 1) AS until
    FROM sightings
    WHERE ts_ms IS NOT NULL
)
SELECT second_ms AS ts_ms, (count(*) FILTER (kind = 'any'))::INTEGER AS active_session,
       (count(*) FILTER (kind = 'error'))::INTEGER AS error_sessions
FROM seconds
LEFT JOIN (SELECT kind, unnest(generate_series(tick, until, 1000)) AS second_ms FROM latest)
    USING (second_ms)
GROUP BY second_ms
