WITH seen AS $page_views
SELECT failure.seq, failure.session_id, failure.page,
       first(success.seq ORDER BY success.ts_ms, success.seq) AS recovered_seq,
       min(success.ts_ms - failure.ts_ms) AS wait_ms
FROM (SELECT * FROM seen WHERE status >= 400) AS failure
LEFT JOIN (SELECT * FROM seen WHERE status < 400) AS success
    ON success.session_id = failure.session_id AND success.page = failure.page
    AND (success.ts_ms, success.seq) > (failure.ts_ms, failure.seq)
GROUP BY 1, 2, 3
