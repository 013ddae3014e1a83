WITH metrics AS (
    SELECT run_id, ts_ms, floor(epoch_us(min(arrived_at)) / 1000)::BIGINT AS first_ms
    FROM metric_samples
    WHERE metric_value IS NOT NULL
      AND metric IN ('ACTIVE_SESSION', 'SUB_PER_SECOND', 'REQUEST_PER_SECOND', 'ERROR_PER_SECOND')
    GROUP BY run_id, ts_ms, metric
), seconds AS (
    SELECT ts_ms, min(first_ms) AS appeared_ms, if(count(*) = 4, max(first_ms), NULL) AS completed_ms
    FROM metrics GROUP BY run_id, ts_ms
)
SELECT floor(ts_ms / 60000)::BIGINT * 60000 AS minute_ms, count(*) AS stats_rows,
       count(*) - count(completed_ms) AS incomplete,
       count(*) FILTER (completed_ms - ts_ms <= 200) AS on_time,
       avg(completed_ms - ts_ms) AS mean_delay_ms, max(completed_ms - ts_ms) AS max_delay_ms,
       max(completed_ms - appeared_ms) AS max_partial_ms
FROM seconds
GROUP BY ALL
