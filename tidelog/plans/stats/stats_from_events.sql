WITH requests AS (
    SELECT user_id, event_type, epoch_ms(date_trunc('minute', ts)) + 60000 AS tick
    FROM events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL
), seen AS (
    SELECT *, unnest(range(tick, tick + 1800000, 60000)) AS ts_ms FROM requests
)
SELECT ts_ms, count(DISTINCT user_id)::INTEGER AS active_session,
       (count(*) FILTER (event_type = 'signup' AND tick = ts_ms))::INTEGER AS sub_per_second,
       count(DISTINCT user_id)::INTEGER AS request_per_second,
       (count(DISTINCT user_id) FILTER (event_type = 'error'))::INTEGER AS error_per_second
FROM (SELECT unnest(generate_series(min(tick), max(tick), 60000)) AS ts_ms FROM requests)
LEFT JOIN seen USING (ts_ms)
GROUP BY ts_ms
