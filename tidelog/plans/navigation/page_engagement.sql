WITH gaps AS (
    SELECT page, (ts_ms - lag(ts_ms) OVER in_order <= 30000) IS NOT TRUE AS is_first,
           lead(ts_ms) OVER in_order - ts_ms AS gap, (gap <= 30000) IS NOT TRUE AS is_last
    FROM $page_views
    WINDOW in_order AS (PARTITION BY session_id ORDER BY ts_ms, seq)
)
SELECT page, count(*) AS views, count(*) FILTER (is_first) AS entries,
       count(*) FILTER (is_last) AS exits, count(*) FILTER (is_first AND is_last) AS bounces,
       avg(gap) FILTER (NOT is_last) AS mean_dwell_ms
FROM gaps
GROUP BY page
