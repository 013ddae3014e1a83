WITH requests AS (
    SELECT *, unnest([10000, 30000, 60000, 300000, 1800000])::BIGINT AS timeout_ms
    FROM $session_requests
), latest AS (
    SELECT timeout_ms, tick,
           least(ts_ms + timeout_ms, (SELECT max(tick) FROM requests),
                 lead(tick) OVER (PARTITION BY timeout_ms, session_id ORDER BY arrived_ms, seq) - 1)
               AS until
    FROM requests
    WHERE arrived_ms - ts_ms <= timeout_ms
), live AS (
    SELECT timeout_ms, second_ms, count(*) AS n
    FROM (SELECT timeout_ms, unnest(generate_series(tick, until, 1000)) AS second_ms FROM latest)
    GROUP BY ALL
), seconds AS (
    SELECT timeout_ms, second_ms, coalesce(n, 0) AS sessions
    FROM (SELECT timeout_ms, unnest(generate_series(min(tick), max(tick), 1000)) AS second_ms
          FROM requests GROUP BY timeout_ms)
    LEFT JOIN live USING (timeout_ms, second_ms)
)
SELECT timeout_ms, floor(second_ms / 3600000)::BIGINT * 3600000 AS hour_ms,
       max(sessions) AS peak_sessions,
       first(second_ms ORDER BY sessions DESC, second_ms) AS peak_ts_ms,
       avg(sessions) AS mean_sessions
FROM seconds
GROUP BY 1, 2
