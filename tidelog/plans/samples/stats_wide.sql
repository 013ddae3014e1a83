SELECT ts_ms,
       coalesce(max(metric_value) FILTER (metric = 'ACTIVE_SESSION'), 0) AS active_session,
       coalesce(max(metric_value) FILTER (metric = 'SUB_PER_SECOND'), 0) AS sub_per_second,
       coalesce(max(metric_value) FILTER (metric = 'REQUEST_PER_SECOND'), 0) AS request_per_second,
       coalesce(max(metric_value) FILTER (metric = 'ERROR_PER_SECOND'), 0) AS error_per_second
FROM $usable_samples
GROUP BY ts_ms
