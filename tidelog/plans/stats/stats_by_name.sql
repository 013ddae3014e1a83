WITH requests AS $line_requests
SELECT ts_ms, active AS active_session, subs AS sub_per_second, total AS request_per_second,
       errors AS error_per_second
FROM $tick_counts
