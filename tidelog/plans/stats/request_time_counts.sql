-- The counted metrics by request time of the relation "requests".
SELECT second_ms AS ts_ms, count(DISTINCT session_id)::INTEGER AS active_session,
       (count(*) FILTER (age = 1 AND starts_with(url, '/sub')))::INTEGER AS sub_per_second,
       (count(*) FILTER (age = 1))::INTEGER AS request_per_second,
       (count(*) FILTER (age = 1 AND status >= 400))::INTEGER AS error_per_second
FROM (SELECT *, (floor(ts_ms / 1000)::BIGINT + age) * 1000 AS second_ms
      FROM (SELECT ts_ms, session_id, url, status, unnest(range(1, 31)) AS age FROM requests))
GROUP BY second_ms
