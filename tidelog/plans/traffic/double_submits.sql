WITH sent AS (
    SELECT DISTINCT * FROM $record_requests
    WHERE method = 'POST' AND session_id NOT IN ('', '-') AND ts IS NOT NULL AND url IS NOT NULL
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM sent AS earlier
        WHERE earlier.session_id = post.session_id AND earlier.url = post.url
          AND earlier.status < 400 AND post.ts_ms - earlier.ts_ms BETWEEN 0 AND 5000
          AND (earlier.ts_ms < post.ts_ms OR earlier.seq < post.seq)
    ) AS is_repeat
    FROM sent AS post
)
SELECT page, count(*) AS posts, count(*) FILTER (is_repeat) AS repeats,
       count(*) FILTER (is_repeat AND status < 400) AS accepted_again
FROM judged
GROUP BY page
