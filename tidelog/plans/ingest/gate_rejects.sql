SELECT DISTINCT seq, arrived_ms - ts_ms AS lag_ms, lag_ms > 30000 AS stale,
       ts_ms NOT BETWEEN tick - 1000 AND tick AS off_second
FROM $record_requests
WHERE stale OR off_second
