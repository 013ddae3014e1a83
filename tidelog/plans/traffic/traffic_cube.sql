WITH labelled AS (
    SELECT DISTINCT seq, session_id, floor(ts_ms / 3600000)::BIGINT * 3600000 AS hour_ms,
           coalesce(nullif(regexp_extract(url, '^/(main|doc|sub)'), ''), 'other') AS a,
           if(method IN ('GET', 'POST'), method, 'other') AS v,
           CASE WHEN status >= 400 THEN 'error' WHEN status < 400 THEN 'ok' ELSE 'unknown' END AS o
    FROM $record_requests
    WHERE ts IS NOT NULL
)
SELECT hour_ms, coalesce(a, 'all') AS area, coalesce(v, 'all') AS verb,
       coalesce(o, 'all') AS outcome, count(*) AS requests, count(DISTINCT session_id) AS sessions
FROM labelled
GROUP BY hour_ms, CUBE (a, v, o)
