-- Each session's requests, and the shares of them that post, go to /sub and fail.
SELECT session_id, count(*) AS requests,
       count(*) FILTER (method = 'POST') / requests AS post_share,
       count(*) FILTER (starts_with(url, '/sub')) / requests AS sub_share,
       count(*) FILTER (status >= 400) / requests AS error_share
FROM (SELECT DISTINCT * FROM $record_requests WHERE session_id IS NOT NULL)
GROUP BY session_id
