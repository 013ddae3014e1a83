WITH timed AS (SELECT tick, ts_ms BETWEEN tick - 1000 AND tick AS is_current
               FROM $record_requests WHERE ts IS NOT NULL)
SELECT tick AS ts_ms, count(*) FILTER (is_current) AS requests,
       count(*) FILTER (NOT is_current) AS dropped
FROM (SELECT unnest(generate_series(min(tick), max(tick), 1000)) AS tick FROM timed)
LEFT JOIN timed USING (tick)
GROUP BY tick
