WITH seen AS (
    SELECT session_id, url, [ts_ms, seq] AS place FROM $page_views
), one AS (
    SELECT session_id, min(place) AS main FROM seen WHERE starts_with(url, '/main') GROUP BY 1
), two AS (
    SELECT session_id, min(place) AS doc FROM seen JOIN one USING (session_id)
    WHERE starts_with(url, '/doc') AND place > main GROUP BY 1
), three AS (
    SELECT session_id, min(place) AS sub FROM seen JOIN two USING (session_id)
    WHERE starts_with(url, '/sub') AND place > doc GROUP BY 1
)
SELECT floor(main[1] / 3600000)::BIGINT * 3600000 AS hour_ms, count(*) AS reached_main,
       count(doc) AS reached_doc, count(sub) AS reached_sub, avg(sub[1] - main[1]) AS mean_ms_to_sub
FROM one LEFT JOIN two USING (session_id) LEFT JOIN three USING (session_id)
GROUP BY 1
