WITH timed AS (
    SELECT DISTINCT *, floor(ts_ms / 60000)::BIGINT AS minute_no
    FROM $record_requests
    WHERE ts IS NOT NULL
), bad AS (
    SELECT minute_no, minute_no - row_number() OVER (ORDER BY minute_no) AS run
    FROM timed
    GROUP BY minute_no
    HAVING count(*) >= 5 AND 5 * count(*) FILTER (status >= 400) >= count(*)
)
SELECT min(minute_no) * 60000 AS start_ms, (max(minute_no) + 1) * 60000 AS end_ms,
       count(*) AS requests, count(*) FILTER (status >= 400) AS errors,
       count(DISTINCT session_id) FILTER (status >= 400) AS sessions_hit
FROM timed JOIN bad USING (minute_no)
GROUP BY run
