WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT shard, floor(epoch_us(arrived_at) / 1000)::BIGINT AS arrived_ms,
           row_number() OVER (PARTITION BY shard ORDER BY arrived_at, seq) AS nth
    FROM weblog_lines
), queue AS (
    SELECT *, unnest([1, 10, 100, 1000]) AS cost_ms, arrived_ms AS start_ms FROM numbered WHERE nth = 1
    UNION ALL
    SELECT next.*, cost_ms, greatest(next.arrived_ms, start_ms + cost_ms)
    FROM queue JOIN numbered AS next ON next.shard = queue.shard AND next.nth = queue.nth + 1
)
SELECT cost_ms, shard, floor(arrived_ms / 3600000)::BIGINT * 3600000 AS hour_ms, count(*) AS messages,
       count(*) FILTER (floor(start_ms / 1000) > floor(arrived_ms / 1000)) AS missed_second,
       count(*) FILTER (start_ms - arrived_ms > 30000) AS timed_out,
       avg(start_ms - arrived_ms) AS mean_wait_ms, max(start_ms - arrived_ms) AS max_wait_ms
FROM queue
GROUP BY ALL
