WITH followed AS (
    SELECT duration, status,
           lead(ts_ms) OVER (PARTITION BY session_id ORDER BY ts_ms, seq) - ts_ms AS gap
    FROM $page_views
)
SELECT status >= 400 AS failed,
       (250 * 2 ** ceil(log2(greatest(duration, 250) / 250)))::BIGINT AS up_to_ms,
       count(*) AS views, count(*) FILTER ((gap <= duration + 30000) IS NOT TRUE) AS exits,
       exits / views AS exit_share
FROM followed
WHERE duration IS NOT NULL AND status IS NOT NULL
GROUP BY failed, up_to_ms
