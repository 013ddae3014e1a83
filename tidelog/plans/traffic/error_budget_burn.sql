WITH minutes AS (
    SELECT floor(ts_ms / 60000)::BIGINT * 60000 AS minute_ms, section_name,
           count(DISTINCT seq) AS requests, count(DISTINCT seq) FILTER (status >= 500) AS failures
    FROM $sectioned_requests
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, 200 * sum(failures) OVER short / sum(requests) OVER short AS short_burn,
       200 * sum(failures) OVER long / sum(requests) OVER long AS long_burn,
       short_burn > 6 AND long_burn > 6 AS is_alert
FROM minutes
WINDOW short AS (PARTITION BY section_name ORDER BY minute_ms RANGE 240000 PRECEDING),
       long AS (PARTITION BY section_name ORDER BY minute_ms RANGE 3540000 PRECEDING)
