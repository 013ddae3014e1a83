SELECT grain, floor(ts_ms / length_ms)::BIGINT * length_ms AS start_ms, metric,
       count(*) AS seconds, avg(metric_value) AS mean_value, max(metric_value) AS peak_value,
       first(ts_ms ORDER BY metric_value DESC, ts_ms) AS peak_ts_ms
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain,
             unnest([60000, 3600000, 86400000]) AS length_ms
      FROM $merge_metrics_max)
GROUP BY 1, 2, 3
