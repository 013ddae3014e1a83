WITH answers AS (
    SELECT *, count(*) FILTER (status < 500) OVER (
        PARTITION BY page ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS run
    FROM (SELECT DISTINCT * FROM $record_requests
          WHERE ts IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL)
)
SELECT page, min(ts_ms) AS from_ms, max(ts_ms) FILTER (status < 500) AS to_ms,
       count(*) FILTER (status >= 500) AS failures,
       count(DISTINCT session_id) FILTER (status >= 500) AS sessions
FROM answers
GROUP BY page, run
HAVING failures >= 3
