WITH gaps AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY session_id ORDER BY ts_ms) AS gap
    FROM $session_requests
    WHERE arrived_ms - ts_ms <= 30000
), numbered AS (
    SELECT *, sum(if(gap <= 30000, 0, 1)) OVER (PARTITION BY session_id ORDER BY ts_ms) AS n
    FROM gaps
)
SELECT session_id, min(ts_ms) AS start_ms, max(ts_ms) + 30000 AS expires_ms, count(*) AS requests,
       count(*) FILTER (status >= 400) AS errors
FROM numbered
GROUP BY session_id, n
