SELECT seq, ts_ms,
       coalesce(max(metric_value) FILTER (metric = 'ACTIVE_SESSION') OVER so_far, 0)
           AS active_session,
       coalesce(max(metric_value) FILTER (metric = 'SUB_PER_SECOND') OVER so_far, 0)
           AS sub_per_second,
       coalesce(max(metric_value) FILTER (metric = 'REQUEST_PER_SECOND') OVER so_far, 0)
           AS request_per_second,
       coalesce(max(metric_value) FILTER (metric = 'ERROR_PER_SECOND') OVER so_far, 0)
           AS error_per_second,
       lead(seq) OVER so_far IS NULL AS is_final
FROM $usable_samples
WINDOW so_far AS (PARTITION BY ts_ms ORDER BY arrived_at, seq)
