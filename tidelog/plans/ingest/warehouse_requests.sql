SELECT seq, ts_ms, page,
       coalesce((SELECT arg_max(section_name, length(url_prefix)) FROM url_sections
                 WHERE starts_with(page, url_prefix)), '(none)') AS section_name,
       session_id,
       nullif(count(session_id) OVER (PARTITION BY session_id), 0) AS session_requests,
       min(ts_ms) FILTER (session_id IS NOT NULL) OVER (PARTITION BY session_id) AS session_first_ms
FROM (SELECT DISTINCT seq, ts_ms, page, session_id FROM $record_requests)
