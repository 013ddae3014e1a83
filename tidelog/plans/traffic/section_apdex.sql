SELECT floor(ts_ms / 3600000)::BIGINT * 3600000 AS hour_ms, section_name, count(*) AS requests,
       count(*) FILTER (served AND duration <= 1500) AS satisfied,
       count(*) FILTER (served AND duration BETWEEN 1501 AND 6000) AS tolerating,
       (satisfied + tolerating / 2) / requests AS apdex
FROM (SELECT DISTINCT *, (status >= 500) IS NOT TRUE AS served
      FROM $sectioned_requests WHERE ts IS NOT NULL AND duration IS NOT NULL)
GROUP BY 1, 2
