WITH cells AS (
    SELECT floor(arrived_ms / 3600000)::BIGINT * 3600000 AS hour_ms,
           unnest(['ip_addr', 'method', 'url', 'response_code', 'response_time', 'session_id'])
               AS field,
           unnest([ip_addr, method, url, response_code, response_time, session_id]) AS content,
           status, duration
    FROM $record_requests
)
SELECT hour_ms, field, count(*) AS total,
       count(*) FILTER (content IS NULL) AS null_values,
       count(*) FILTER (content = '') AS empty_values,
       count(*) FILTER (content <> '' AND CASE field WHEN 'response_code' THEN status IS NULL
                                                     WHEN 'response_time' THEN duration IS NULL
                                                     ELSE contains(content, ' ') END)
           AS invalid_values,
       count(DISTINCT content) AS distinct_values,
       max(length(content))::INTEGER AS max_length
FROM cells
GROUP BY ALL
