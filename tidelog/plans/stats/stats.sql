WITH requests AS $line_requests
SELECT ts_ms, active AS active_session, subs AS sub_per_second, active AS request_per_second,
       hit AS error_per_second
FROM $tick_counts
