WITH parts AS (
    SELECT second_ms, greatest(ts_ms, second_ms - 1000) AS from_ms,
           least(ts_ms + duration, second_ms) AS to_ms
    FROM (SELECT *, unnest(range((floor(ts_ms / 1000)::BIGINT + 1) * 1000,
                                 ts_ms + duration + 1000, 1000)) AS second_ms
          FROM (SELECT DISTINCT seq, ts_ms, duration FROM $record_requests
                WHERE ts IS NOT NULL AND duration > 0))
), at_starts AS (
    SELECT *, (SELECT count(*) FROM parts AS other
               WHERE other.second_ms = own.second_ms
                 AND other.from_ms <= own.from_ms AND own.from_ms < other.to_ms) AS in_flight
    FROM parts AS own
)
SELECT second_ms AS ts_ms, max(in_flight) AS peak_in_flight, sum(to_ms - from_ms)::BIGINT AS busy_ms
FROM at_starts
GROUP BY second_ms
