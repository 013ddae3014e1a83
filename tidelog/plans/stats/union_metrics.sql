SELECT ts_ms, upper(name) AS metric, metric_value
FROM (UNPIVOT $record_stats ON COLUMNS(* EXCLUDE (ts_ms)) INTO NAME name VALUE metric_value)
WHERE ts_ms >= (SELECT min(tick)
                FROM $session_requests
                WHERE CASE name WHEN 'sub_per_second' THEN starts_with(url, '/sub')
                                WHEN 'error_per_second' THEN status >= 400
                                ELSE true END)
