WITH active AS (
    SELECT DISTINCT session_id, floor(ts_ms / 3600000)::BIGINT AS hour_no FROM $session_requests
), cohorts AS (
    SELECT session_id, min(hour_no) AS first_no, count(*) OVER (PARTITION BY min(hour_no)) AS size
    FROM active
    GROUP BY session_id
)
SELECT first_no * 3600000 AS cohort_ms, hour_no - first_no AS hours_later, count(*) AS sessions,
       count(*) / size AS share
FROM active JOIN cohorts USING (session_id)
GROUP BY first_no, hour_no, size
