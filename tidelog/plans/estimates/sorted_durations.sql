-- All valid response times of each minute's lines, in ascending order.
SELECT floor(ts_ms / 60000)::BIGINT * 60000 AS minute_ms,
       list(duration ORDER BY duration) AS durations
FROM $line_requests
WHERE duration IS NOT NULL
GROUP BY 1
