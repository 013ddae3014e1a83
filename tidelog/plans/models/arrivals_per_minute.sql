-- The requests that arrived in each minute from the first to the last, quiet minutes included.
WITH arrivals AS (
    SELECT DISTINCT seq, floor(arrived_ms / 60000)::BIGINT * 60000 AS minute_ms
    FROM $record_requests
)
SELECT minute_ms, count(seq) AS actual
FROM (SELECT unnest(generate_series(min(minute_ms), max(minute_ms), 60000)) AS minute_ms
      FROM arrivals)
LEFT JOIN arrivals USING (minute_ms)
GROUP BY minute_ms
