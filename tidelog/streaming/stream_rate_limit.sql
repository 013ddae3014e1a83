WITH arrivals AS (
    SELECT DISTINCT seq, ip_addr, arrived_ms FROM $record_requests WHERE ip_addr IS NOT NULL
)
SELECT (floor(arrived_ms / 1000)::BIGINT + 1) * 1000 AS end_ms, ip_addr, max(load) AS requests
FROM (SELECT *, count(*) OVER (PARTITION BY ip_addr ORDER BY arrived_ms RANGE 30000 PRECEDING) AS load
      FROM arrivals)
WHERE load > 10
GROUP BY ALL
