WITH pauses AS (
    SELECT ts_ms - lag(ts_ms) OVER (PARTITION BY session_id ORDER BY ts_ms, seq) AS pause_ms
    FROM $page_views
    QUALIFY pause_ms IS NOT NULL
)
SELECT (1000 * 2 ** ceil(log2(greatest(pause_ms, 1000) / 1000)))::BIGINT AS up_to_ms,
       count(*) AS pauses,
       sum(count(*)) OVER (ORDER BY up_to_ms) / sum(count(*)) OVER () AS share_within
FROM pauses
GROUP BY up_to_ms
