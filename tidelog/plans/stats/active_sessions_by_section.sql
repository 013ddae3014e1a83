WITH requests AS (
    SELECT * FROM $sectioned_requests WHERE ts IS NOT NULL AND session_id IS NOT NULL
), latest AS (
    SELECT section_name, tick,
           least(ts_ms + 30000, (SELECT max(tick) FROM requests),
                 lead(tick) OVER (PARTITION BY session_id ORDER BY arrived_ms, seq) - 1) AS until
    FROM requests
    WHERE arrived_ms - ts_ms <= 30000
)
SELECT ts_ms, section_name, count(*)::INTEGER AS active_session
FROM (SELECT section_name, unnest(generate_series(tick, until, 1000)) AS ts_ms FROM latest)
GROUP BY ALL
