SELECT floor(ts_ms / 3600000)::BIGINT * 3600000 AS hour_ms, page, count(*) AS requests,
       count(*) FILTER (status >= 400) AS errors, max(arrived_ms) AS last_arrived_ms
FROM (SELECT DISTINCT * FROM $record_requests WHERE ts IS NOT NULL AND url IS NOT NULL)
GROUP BY 1, 2
