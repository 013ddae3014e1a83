SELECT floor(ts_ms / 3600000)::BIGINT * 3600000 AS hour_ms, section_name, count(*) AS requests,
       avg(duration) AS mean_ms,
       list_sort(list(duration))[(count(*) * 50 + 99) // 100] AS p50_ms,
       list_sort(list(duration))[(count(*) * 95 + 99) // 100] AS p95_ms,
       list_sort(list(duration))[(count(*) * 99 + 99) // 100] AS p99_ms
FROM (SELECT DISTINCT * FROM $sectioned_requests WHERE ts IS NOT NULL AND duration IS NOT NULL)
GROUP BY 1, 2
