SELECT ip_addr, count(*) AS requests,
       list_sort(list(arrived_ms - ts_ms))[(count(*) + 1) // 2] AS median_lag_ms,
       count(*) FILTER (ts_ms - floor(arrived_ms / 1000) * 1000 NOT BETWEEN 0 AND 1000) AS refused,
       count(*) FILTER (arrived_ms - ts_ms > 30000) AS stale
FROM (SELECT DISTINCT seq, ip_addr, arrived_ms, ts_ms
      FROM $record_requests WHERE ts IS NOT NULL AND ip_addr IS NOT NULL)
GROUP BY ip_addr
HAVING requests >= 5 AND refused / requests > 0.5
