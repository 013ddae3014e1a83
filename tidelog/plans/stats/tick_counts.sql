-- All per-second counts of the relation "requests", which the enclosing statement defines.
WITH admitted AS (
    SELECT *, unnest(if(status >= 400, ['any', 'error'], ['any'])) AS kind
    FROM requests
    WHERE arrived_ms - ts_ms <= 30000
), latest AS (
    SELECT kind, tick, ts_ms,
           lead(tick) OVER (PARTITION BY kind, session_id ORDER BY arrived_ms, seq) AS replaced
    FROM admitted
), live AS (
    SELECT kind, unnest(generate_series(
               tick, least(ts_ms + 30000, replaced - 1, (SELECT max(tick) FROM requests)), 1000))
               AS tick
    FROM latest
), sessions AS (
    SELECT tick, count(*) FILTER (kind = 'any') AS active, count(*) FILTER (kind = 'error') AS hit
    FROM live
    GROUP BY tick
), counted AS (
    SELECT tick, count(*) AS total, count(*) FILTER (starts_with(url, '/sub')) AS subs,
           count(*) FILTER (status >= 400) AS errors
    FROM requests
    WHERE ts_ms BETWEEN tick - 1000 AND tick
    GROUP BY tick
)
SELECT tick AS ts_ms, coalesce(COLUMNS(* EXCLUDE (tick)), 0)::INTEGER
FROM (SELECT unnest(generate_series(min(tick), max(tick), 1000)) AS tick FROM requests)
LEFT JOIN sessions USING (tick)
LEFT JOIN counted USING (tick)
