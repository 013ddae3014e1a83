SELECT shard, floor(arrived_ms / 3600000)::BIGINT * 3600000 AS hour_ms, count(*) AS lines,
       count(*) FILTER (lag_ms < 0) AS ahead, count(*) FILTER (lag_ms > 30000) AS stale,
       list_sort(list(lag_ms))[(count(*) * 50 + 99) // 100] AS p50_lag_ms,
       list_sort(list(lag_ms))[(count(*) * 99 + 99) // 100] AS p99_lag_ms
FROM (SELECT *, arrived_ms - ts_ms AS lag_ms FROM $line_requests)
GROUP BY 1, 2
