WITH changes AS (
    SELECT *, ip_addr IS DISTINCT FROM lag(ip_addr) OVER (
               PARTITION BY session_id ORDER BY ts_ms, seq) AS moved
    FROM (SELECT DISTINCT * FROM $session_requests WHERE ip_addr IS NOT NULL)
), numbered AS (
    SELECT *, sum(moved::INTEGER) OVER (PARTITION BY session_id ORDER BY ts_ms, seq) AS n
    FROM changes
)
SELECT session_id, n::INTEGER AS span_no, ip_addr, min(ts_ms) AS from_ms,
       lead(min(ts_ms)) OVER (PARTITION BY session_id ORDER BY n) AS to_ms, count(*) AS requests
FROM numbered
GROUP BY session_id, n, ip_addr
