SELECT floor(arrived_ms / 60000)::BIGINT * 60000 AS minute_ms, section_name, count(*) AS requests,
       count(*) FILTER (status >= 400) AS errors, avg(duration) AS mean_ms
FROM $sectioned_requests
GROUP BY 1, 2
