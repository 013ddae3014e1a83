WITH timed AS (
    SELECT DISTINCT seq, floor(ts_ms / 3600000)::BIGINT * 3600000 AS own_ms, section_name, duration
    FROM $sectioned_requests WHERE ts IS NOT NULL AND duration IS NOT NULL
), shares AS (
    SELECT own_ms + age * 3600000 AS hour_ms, section_name,
           count(*) FILTER (age = 0) OVER whole AS requests,
           count(*) FILTER (age = 1) OVER whole AS previous_requests,
           count(*) FILTER (age = 0) OVER so_far AS within_now,
           count(*) FILTER (age = 1) OVER so_far AS within_before
    FROM (SELECT *, unnest([0, 1]) AS age FROM timed)
    WINDOW whole AS (PARTITION BY own_ms + age * 3600000, section_name),
           so_far AS (PARTITION BY own_ms + age * 3600000, section_name ORDER BY duration)
)
SELECT hour_ms, section_name, requests, previous_requests,
       max(within_before / previous_requests - within_now / requests) AS slower_by,
       max(within_now / requests - within_before / previous_requests) AS faster_by,
       slower_by >= 0.05
           AND exp(-2 * slower_by * slower_by / (1 / requests + 1 / previous_requests)) <= 0.01
           AS is_regression
FROM shares
WHERE requests > 0 AND previous_requests > 0
GROUP BY 1, 2, 3, 4
