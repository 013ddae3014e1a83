WITH gaps AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY session_id ORDER BY ts_ms, seq) AS gap
    FROM $page_views
), numbered AS (
    SELECT *, sum(if(gap <= 30000, 0, 1)) OVER (PARTITION BY session_id ORDER BY ts_ms, seq) AS n
    FROM gaps
)
SELECT session_id, n::INTEGER AS visit_no, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
       first(url ORDER BY ts_ms, seq) AS entry_url, last(url ORDER BY ts_ms, seq) AS exit_url,
       count(*) AS requests, count(*) FILTER (starts_with(url, '/sub')) AS sub_requests,
       count(*) FILTER (status >= 400) AS errors
FROM numbered
GROUP BY session_id, n
