-- Each request with a time, a session and a url, once, with its place in the session.
SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ts, seq) AS nth
FROM (SELECT DISTINCT * FROM $session_requests WHERE url IS NOT NULL)
