SELECT ts_ms, metric, metric_value AS expected,
       CASE metric WHEN 'ACTIVE_SESSION' THEN active_session
                   WHEN 'SUB_PER_SECOND' THEN sub_per_second
                   WHEN 'REQUEST_PER_SECOND' THEN request_per_second
                   ELSE error_per_second END AS stored,
       CASE WHEN stored IS NULL THEN 'missing'
            WHEN stored < expected THEN 'too_low'
            ELSE 'too_high' END AS problem
FROM $merge_metrics_max
LEFT JOIN $stored_stats USING (ts_ms)
WHERE stored IS DISTINCT FROM expected
