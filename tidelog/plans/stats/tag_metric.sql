SELECT ts_ms, upper(metric) AS metric, metric_value
FROM (UNPIVOT $stats ON COLUMNS(* EXCLUDE (ts_ms)) INTO NAME metric VALUE metric_value)
