SELECT tick AS ts_ms, url_prefix, count(*) AS requests
FROM $record_requests AS r
JOIN url_sections ON starts_with(url, url_prefix)
WHERE r.ts_ms BETWEEN tick - 1000 AND tick
GROUP BY tick, url_prefix
