SELECT ip_addr, count(*) AS requests, count(*) FILTER (recent > 10) AS breaches,
       max(recent) AS peak_load, min(ts_ms) FILTER (recent > 10) AS first_breach_ms
FROM (SELECT *, count(*) OVER (PARTITION BY ip_addr ORDER BY ts_ms
                               RANGE BETWEEN 30000 PRECEDING AND CURRENT ROW) AS recent
      FROM (SELECT DISTINCT * FROM $record_requests WHERE ts IS NOT NULL AND ip_addr IS NOT NULL))
GROUP BY ip_addr
HAVING max(recent) > 10
