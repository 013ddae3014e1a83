WITH requests AS $record_requests,
silences AS (
    SELECT lag(arrived_ms) OVER (ORDER BY arrived_ms) AS from_ms, arrived_ms AS to_ms
    FROM requests
    QUALIFY to_ms - from_ms >= 10000
)
SELECT from_ms, to_ms, count(DISTINCT seq) AS held_up
FROM silences LEFT JOIN requests ON ts_ms >= from_ms AND ts_ms < to_ms AND arrived_ms >= to_ms
GROUP BY from_ms, to_ms
