WITH failures AS (
    SELECT DISTINCT start_ms, errors AS all_errors, r.*
    FROM $sectioned_requests AS r
    JOIN $error_rate_incidents ON ts_ms >= start_ms AND ts_ms < end_ms
    WHERE status >= 400
), traits AS (
    SELECT start_ms, all_errors,
           unnest(['section_name', 'page', 'method', 'status', 'ip_addr']) AS trait,
           unnest([section_name, page, method, status::VARCHAR, ip_addr]) AS suspect
    FROM failures
)
SELECT start_ms, trait, suspect, count(*) AS errors, count(*) / all_errors AS share
FROM traits
WHERE suspect IS NOT NULL
GROUP BY start_ms, all_errors, trait, suspect
QUALIFY row_number() OVER (PARTITION BY start_ms, trait ORDER BY count(*) DESC, suspect) = 1
