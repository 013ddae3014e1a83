SELECT first_ms, last_ms, count(arrived_ms) AS messages
FROM (SELECT lag(ts_ms) OVER (ORDER BY ts_ms) + 1000 AS first_ms, ts_ms - 1000 AS last_ms
      FROM $stored_stats)
LEFT JOIN $parsed_lines ON arrived_ms >= first_ms - 1000 AND arrived_ms < last_ms
WHERE first_ms <= last_ms
GROUP BY ALL
